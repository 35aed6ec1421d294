, plain_tokens AS (
  SELECT date, newspaper, list_filter(tokens, lambda x: NOT list_contains(list_transform({builtin_stop_words}, lambda w: lower(w)), x)) AS t
  FROM tokenized WHERE newspaper IS NOT NULL),
plain_counts AS (
  SELECT date, newspaper, topic, count(*) AS topic_count FROM (
    SELECT date, newspaper, unnest(t) AS topic FROM plain_tokens
    UNION ALL SELECT date, newspaper, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM plain_tokens)
  GROUP BY ALL),
plain_top AS (
  SELECT date, newspaper, topic FROM plain_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY topic_count DESC, newspaper, topic) <= 200),
usual_top AS (SELECT date, newspaper, topic FROM top_topics),
changed AS (SELECT *, 'removed' AS change FROM (FROM plain_top EXCEPT FROM usual_top)
            UNION ALL SELECT *, 'added' FROM (FROM usual_top EXCEPT FROM plain_top))
SELECT date, newspaper, topic, change, coalesce(u.topic_count, 0) AS count_with, coalesce(p.topic_count, 0) AS count_without
FROM changed LEFT JOIN topic_counts u USING (date, newspaper, topic) LEFT JOIN plain_counts p USING (date, newspaper, topic)
