, staged AS (SELECT DISTINCT date, topic FROM top_topics)
SELECT date, count(*)::BIGINT AS staged,
       count(*) FILTER (WHERE topic IN (SELECT topic FROM known_topics))::BIGINT AS known,
       count(*) FILTER (WHERE topic NOT IN (SELECT topic FROM known_topics WHERE topic IS NOT NULL))::BIGINT AS new
FROM staged GROUP BY date
