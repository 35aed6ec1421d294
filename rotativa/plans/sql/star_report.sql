, latest AS (
  SELECT f.* FROM topic_facts f
  JOIN (SELECT date, max(creation_date) AS m FROM topic_facts GROUP BY date) l
    ON f.date = l.date AND f.creation_date = l.m
)
SELECT l.date, n.newspaper, t.topic, sum(l.topic_count)::BIGINT AS topic_count
FROM latest l JOIN known_newspapers n USING (id_newspaper) JOIN known_topics t USING (id_topic)
GROUP BY l.date, n.newspaper, t.topic
