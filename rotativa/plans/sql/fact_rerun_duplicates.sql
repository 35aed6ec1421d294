SELECT date, id_newspaper, id_topic, count(*)::BIGINT AS copies, count(DISTINCT creation_date)::BIGINT AS loads,
       min(creation_date) AS first_load, max(creation_date) AS last_load,
       count(DISTINCT topic_count) > 1 AS counts_differ
FROM topic_facts GROUP BY date, id_newspaper, id_topic HAVING count(*) > 1
