SELECT date, newspaper, bigram, count(*)::BIGINT AS count
FROM (SELECT date, newspaper, unnest(bigrams) AS bigram FROM silver WHERE newspaper IS NOT NULL)
GROUP BY date, newspaper, bigram
