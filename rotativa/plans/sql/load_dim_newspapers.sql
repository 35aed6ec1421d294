, np_staged AS (
  SELECT newspaper, min(date) AS first_date FROM headlines WHERE newspaper IS NOT NULL GROUP BY newspaper
), np_new AS (
  SELECT * FROM np_staged WHERE newspaper NOT IN (SELECT newspaper FROM known_newspapers WHERE newspaper IS NOT NULL)
), dim_np AS (
  SELECT id_newspaper, newspaper, creation_date FROM known_newspapers
  UNION ALL
  SELECT (SELECT coalesce(max(id_newspaper), 0) FROM known_newspapers)
         + row_number() OVER (ORDER BY first_date, newspaper), newspaper, (first_date || ' 07:00:00+00')::TIMESTAMPTZ
  FROM np_new
), tp_staged AS (
  SELECT topic, min(date) AS first_date FROM top_topics GROUP BY topic
), tp_new AS (
  SELECT * FROM tp_staged WHERE topic NOT IN (SELECT topic FROM known_topics WHERE topic IS NOT NULL)
), dim_tp AS (
  SELECT id_topic, topic, creation_date FROM known_topics
  UNION ALL
  SELECT (SELECT coalesce(max(id_topic), 0) FROM known_topics)
         + row_number() OVER (ORDER BY first_date, topic), topic, (first_date || ' 07:00:00+00')::TIMESTAMPTZ
  FROM tp_new
), new_facts AS (
  SELECT CAST(t.date AS DATE) AS date, n.id_newspaper, p.id_topic, t.topic_count,
         (t.date || ' 07:00:00+00')::TIMESTAMPTZ AS creation_date
  FROM top_topics t
  JOIN dim_np n ON n.newspaper = t.newspaper
  JOIN dim_tp p ON p.topic = t.topic
), all_facts AS (
  SELECT * FROM new_facts
  UNION ALL
  SELECT date, id_newspaper, id_topic, topic_count, creation_date FROM topic_facts
  WHERE strftime(date, '%Y-%m-%d') NOT IN (SELECT DISTINCT date FROM headlines)
)
SELECT id_newspaper::BIGINT AS id_newspaper, newspaper, creation_date FROM dim_np
