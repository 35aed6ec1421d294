SELECT date, newspaper, topic, topic_count, is_bigram FROM topic_counts
