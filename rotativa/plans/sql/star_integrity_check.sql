SELECT 'fact_orphan_newspaper' AS "check", (SELECT count(*) FROM topic_facts WHERE id_newspaper NOT IN (SELECT id_newspaper FROM known_newspapers))::BIGINT AS violations
UNION ALL SELECT 'fact_orphan_topic', (SELECT count(*) FROM topic_facts WHERE id_topic NOT IN (SELECT id_topic FROM known_topics))::BIGINT
UNION ALL SELECT 'newspaper_null_name', (SELECT count(*) FROM known_newspapers WHERE newspaper IS NULL)::BIGINT
UNION ALL SELECT 'topic_null_name', (SELECT count(*) FROM known_topics WHERE topic IS NULL)::BIGINT
UNION ALL SELECT 'newspaper_repeated_name', (SELECT count(newspaper) - count(DISTINCT newspaper) FROM known_newspapers)::BIGINT
UNION ALL SELECT 'topic_repeated_name', (SELECT count(topic) - count(DISTINCT topic) FROM known_topics)::BIGINT
UNION ALL SELECT 'newspaper_key_gaps', (SELECT coalesce(max(id_newspaper), 0) - count(*) FROM known_newspapers)::BIGINT
UNION ALL SELECT 'fact_repeated_key', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM topic_facts GROUP BY date, id_newspaper, id_topic))::BIGINT
