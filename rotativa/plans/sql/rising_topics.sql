, c AS (SELECT date, topic, sum(topic_count) AS c FROM topic_counts GROUP BY date, topic),
cand AS (
  SELECT a.date, a.topic, a.c AS count_today, coalesce(b.c, 0) AS count_before,
         (a.c + 1)::DOUBLE / (coalesce(b.c, 0) + 1) AS growth
  FROM c a LEFT JOIN c b
    ON b.topic = a.topic AND b.date = strftime(CAST(a.date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
  WHERE a.c >= 5 AND a.date > (SELECT min(date) FROM headlines)
)
SELECT * FROM (
  SELECT date, (row_number() OVER (PARTITION BY date ORDER BY growth DESC, count_today DESC, topic))::INT AS rank,
         topic, count_today::BIGINT AS count_today, count_before::BIGINT AS count_before, growth
  FROM cand)
WHERE rank <= 20
