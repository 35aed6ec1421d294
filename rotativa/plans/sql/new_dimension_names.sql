SELECT DISTINCT date, 'newspaper' AS kind, newspaper AS name FROM headlines
WHERE newspaper IS NOT NULL AND newspaper NOT IN (SELECT newspaper FROM known_newspapers WHERE newspaper IS NOT NULL)
UNION ALL
SELECT DISTINCT date, 'topic' AS kind, topic AS name FROM top_topics
WHERE topic NOT IN (SELECT topic FROM known_topics WHERE topic IS NOT NULL)
