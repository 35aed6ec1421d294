, latest AS (
  SELECT f.* FROM topic_facts f
  JOIN (SELECT date, max(creation_date) AS m FROM topic_facts GROUP BY date) l
    ON f.date = l.date AND f.creation_date = l.m
), weekly AS (
  SELECT date_trunc('week', date)::DATE AS week, id_topic, sum(topic_count)::BIGINT AS total_count,
         count(DISTINCT date)::BIGINT AS days
  FROM latest GROUP BY 1, 2
)
SELECT w.week, w.rank, w.id_topic, t.topic, w.total_count, w.days FROM (
  SELECT *, (row_number() OVER (PARTITION BY week ORDER BY total_count DESC, id_topic))::INT AS rank FROM weekly
) w LEFT JOIN known_topics t USING (id_topic)
WHERE w.rank <= 25
