, sizes AS (
  SELECT newspaper, sum(len(tokens_clean))::BIGINT AS tokens, count(DISTINCT date)::BIGINT AS days
  FROM silver WHERE newspaper IS NOT NULL GROUP BY newspaper
), words AS (
  SELECT newspaper, count(DISTINCT token)::BIGINT AS distinct_tokens
  FROM (SELECT newspaper, unnest(tokens_clean) AS token FROM silver WHERE newspaper IS NOT NULL)
  WHERE token <> '' GROUP BY newspaper
)
SELECT s.newspaper, s.tokens, coalesce(w.distinct_tokens, 0)::BIGINT AS distinct_tokens,
       CASE WHEN s.tokens > 0 THEN coalesce(w.distinct_tokens, 0)::DOUBLE / s.tokens END AS ratio, s.days
FROM sizes s LEFT JOIN words w USING (newspaper)
