SELECT * FROM (
  SELECT date, newspaper,
         (row_number() OVER (PARTITION BY date, newspaper ORDER BY topic_count DESC, topic))::INT AS rank,
         topic, topic_count
  FROM topic_counts)
WHERE rank <= 10
