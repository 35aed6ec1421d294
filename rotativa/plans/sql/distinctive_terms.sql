, tf AS (
  SELECT newspaper, token, count(*)::BIGINT AS tf
  FROM (SELECT newspaper, unnest(tokens_clean) AS token FROM silver WHERE newspaper IS NOT NULL)
  WHERE token <> ''
  GROUP BY newspaper, token
), dfs AS (SELECT token, count(*)::BIGINT AS df FROM tf GROUP BY token),
n AS (SELECT count(DISTINCT newspaper) AS n FROM tf),
scored AS (
  SELECT tf.newspaper, tf.token, tf.tf, dfs.df, tf.tf * ln((n.n + 1)::DOUBLE / (dfs.df + 1)) AS score
  FROM tf JOIN dfs USING (token) CROSS JOIN n
)
SELECT * FROM (
  SELECT newspaper, (row_number() OVER (PARTITION BY newspaper ORDER BY score DESC, token))::INT AS rank,
         token, tf, df, score
  FROM scored)
WHERE rank <= 20
