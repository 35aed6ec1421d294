SELECT date, newspaper, topic, topic_count, (date || ' 07:00:00+00')::TIMESTAMPTZ AS creation_date FROM top_topics
