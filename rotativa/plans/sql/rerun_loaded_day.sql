, d AS (SELECT * FROM top_topics WHERE date = '2024-04-10'),
np_new AS (
  SELECT DISTINCT newspaper FROM headlines
  WHERE date = '2024-04-10' AND newspaper IS NOT NULL
    AND newspaper NOT IN (SELECT newspaper FROM known_newspapers WHERE newspaper IS NOT NULL)
), np AS (
  SELECT id_newspaper, newspaper FROM known_newspapers WHERE newspaper IS NOT NULL
  UNION ALL
  SELECT (SELECT coalesce(max(id_newspaper), 0) FROM known_newspapers) + row_number() OVER (ORDER BY newspaper), newspaper
  FROM np_new
), tp_new AS (
  SELECT DISTINCT topic FROM d WHERE topic NOT IN (SELECT topic FROM known_topics WHERE topic IS NOT NULL)
), tp AS (
  SELECT id_topic, topic FROM known_topics
  UNION ALL
  SELECT (SELECT coalesce(max(id_topic), 0) FROM known_topics) + row_number() OVER (ORDER BY topic), topic FROM tp_new
)
SELECT CAST(d.date AS DATE) AS date, d.newspaper, d.topic, d.topic_count, np.id_newspaper::BIGINT, tp.id_topic::BIGINT,
       TIMESTAMPTZ '2024-04-10 09:00:00+00' AS creation_date
FROM d JOIN np USING (newspaper) JOIN tp USING (topic)
