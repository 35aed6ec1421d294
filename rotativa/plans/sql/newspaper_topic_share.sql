, latest AS (
  SELECT f.* FROM topic_facts f
  JOIN (SELECT date, max(creation_date) AS m FROM topic_facts GROUP BY date) l
    ON f.date = l.date AND f.creation_date = l.m
), g AS (
  SELECT date, id_newspaper, sum(topic_count)::BIGINT AS total_count, count(DISTINCT id_topic)::BIGINT AS topics
  FROM latest GROUP BY date, id_newspaper
)
SELECT g.date, g.id_newspaper, n.newspaper, g.total_count, g.topics,
       g.total_count::DOUBLE / sum(g.total_count) OVER (PARTITION BY g.date) AS share
FROM g LEFT JOIN known_newspapers n USING (id_newspaper)
