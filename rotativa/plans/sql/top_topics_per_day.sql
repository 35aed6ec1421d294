SELECT date, rank, newspaper, topic, topic_count FROM top_topics
