, per_day AS (
  SELECT topic, date, count(*) AS n, sum(topic_count) AS t FROM topic_counts GROUP BY topic, date
)
SELECT topic, min(date) AS first_date, arg_min(n, date)::BIGINT AS first_newspapers,
       count(*)::BIGINT AS days_seen, sum(t)::BIGINT AS total_count
FROM per_day GROUP BY topic
