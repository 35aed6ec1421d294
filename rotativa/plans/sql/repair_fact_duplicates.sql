SELECT f.date, f.id_newspaper, f.id_topic, f.topic_count, f.creation_date FROM topic_facts f
JOIN (SELECT date, max(creation_date) AS m FROM topic_facts GROUP BY date) l
  ON f.date = l.date AND f.creation_date = l.m
