SELECT date, topic, count(*)::BIGINT AS newspapers, sum(topic_count)::BIGINT AS total_count,
       arg_min(newspaper, (-topic_count, newspaper)) AS top_newspaper
FROM topic_counts
WHERE topic <> '' AND NOT starts_with(topic, ' ') AND NOT ends_with(topic, ' ')
GROUP BY date, topic
HAVING count(*) >= 3
