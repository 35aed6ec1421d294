, latest AS (
  SELECT f.* FROM topic_facts f
  JOIN (SELECT date, max(creation_date) AS m FROM topic_facts GROUP BY date) l
    ON f.date = l.date AND f.creation_date = l.m
)
SELECT l.id_topic, t.topic, l.date, sum(l.topic_count)::BIGINT AS total_count,
       count(DISTINCT l.id_newspaper)::BIGINT AS newspapers
FROM latest l LEFT JOIN known_topics t USING (id_topic)
GROUP BY l.id_topic, t.topic, l.date
