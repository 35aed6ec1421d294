, latest AS (SELECT * FROM topic_facts QUALIFY creation_date = max(creation_date) OVER (PARTITION BY date)),
found AS (SELECT f.date::DATE AS date, newspaper, topic, sum(topic_count)::BIGINT AS stored_count
          FROM latest f JOIN known_newspapers USING (id_newspaper) JOIN known_topics USING (id_topic) GROUP BY ALL),
expected AS (SELECT try_cast(date AS DATE) AS date, newspaper, topic, topic_count AS expected_count FROM top_topics
             WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) IS NOT NULL)
SELECT date, newspaper, topic, CASE WHEN stored_count IS NULL THEN 'missing' WHEN expected_count IS NULL THEN 'extra'
       ELSE 'different' END AS problem, stored_count, expected_count
FROM found FULL JOIN expected USING (date, newspaper, topic) WHERE stored_count IS DISTINCT FROM expected_count
