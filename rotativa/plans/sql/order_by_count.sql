, terms AS (
  SELECT date, 'token' AS kind, newspaper, token AS term, count(*)::BIGINT AS count
  FROM (SELECT date, newspaper, unnest(tokens_clean) AS token FROM silver WHERE newspaper IS NOT NULL)
  GROUP BY date, newspaper, token
  UNION ALL
  SELECT date, 'bigram' AS kind, newspaper, bigram AS term, count(*)::BIGINT AS count
  FROM (SELECT date, newspaper, unnest(bigrams) AS bigram FROM silver WHERE newspaper IS NOT NULL)
  GROUP BY date, newspaper, bigram
)
SELECT date, kind, (row_number() OVER (PARTITION BY date, kind ORDER BY count DESC, newspaper, term))::BIGINT AS position,
       newspaper, term, count
FROM terms
