, custom AS (SELECT DISTINCT stopword FROM stop_words WHERE stopword IS NOT NULL),
builtin AS (SELECT DISTINCT unnest({builtin_stop_words}) AS stopword)
SELECT coalesce(c.stopword, b.stopword) AS stopword, c.stopword IS NOT NULL AS in_custom, b.stopword IS NOT NULL AS in_builtin
FROM custom c FULL OUTER JOIN builtin b ON c.stopword = b.stopword
