SELECT date, newspaper, token, count(*)::BIGINT AS count
FROM (SELECT date, newspaper, unnest(tokens_clean) AS token FROM silver WHERE newspaper IS NOT NULL)
GROUP BY date, newspaper, token
