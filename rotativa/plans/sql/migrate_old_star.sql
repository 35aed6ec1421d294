, dated AS (SELECT (creation_date AT TIME ZONE 'UTC')::DATE AS date, id_newspaper, id_topic, topic_count, creation_date FROM topic_facts),
latest AS (SELECT * FROM dated QUALIFY creation_date = max(creation_date) OVER (PARTITION BY date)),
newspaper_keys AS (SELECT id_newspaper, min(id_newspaper) OVER (PARTITION BY newspaper) AS lasting FROM known_newspapers WHERE newspaper IS NOT NULL),
topic_keys AS (SELECT id_topic, min(id_topic) OVER (PARTITION BY topic) AS lasting FROM known_topics WHERE topic IS NOT NULL)
SELECT date, n.lasting AS id_newspaper, t.lasting AS id_topic, sum(topic_count)::BIGINT AS topic_count, max(creation_date) AS creation_date
FROM latest JOIN newspaper_keys n USING (id_newspaper) JOIN topic_keys t USING (id_topic) GROUP BY date, n.lasting, t.lasting
