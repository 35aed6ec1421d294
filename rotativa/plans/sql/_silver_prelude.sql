WITH sw AS (
  SELECT list(DISTINCT w) AS words FROM (
    SELECT lower(stopword) AS w FROM stop_words WHERE stopword IS NOT NULL
    UNION ALL SELECT lower(unnest({builtin_stop_words}))
  )
),
cleaned AS (
  SELECT date, title, newspaper,
         regexp_replace(lower(regexp_replace(title, '[^a-zA-Z0-9áéíóúñÁÉÍÓÚÑ ]', '', 'g')), '\s+', ' ', 'g') AS title_clean
  FROM headlines
),
tokenized AS (
  SELECT *, CASE WHEN title_clean IS NULL THEN []::VARCHAR[]
                 WHEN title_clean = '' THEN ['']
                 WHEN rtrim(title_clean) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(title_clean), ' ') END AS tokens
  FROM cleaned
),
kept AS (
  SELECT t.*, list_filter(t.tokens, lambda x: NOT list_contains(sw.words, lower(x))) AS tokens_clean
  FROM tokenized t CROSS JOIN sw
),
silver AS (
  SELECT *, CASE WHEN len(tokens_clean) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(tokens_clean)),
                                lambda i: tokens_clean[i] || ' ' || tokens_clean[i + 1]) END AS bigrams
  FROM kept
),
topic_counts AS (
  SELECT date, newspaper, topic, count(*)::BIGINT AS topic_count, contains(topic, ' ') AS is_bigram
  FROM (SELECT date, newspaper, unnest(list_concat(tokens_clean, bigrams)) AS topic
        FROM silver WHERE newspaper IS NOT NULL)
  GROUP BY date, newspaper, topic
),
top_topics AS (
  SELECT * FROM (
    SELECT date, (row_number() OVER (PARTITION BY date ORDER BY topic_count DESC, newspaper, topic))::INT AS rank,
           newspaper, topic, topic_count
    FROM topic_counts)
  WHERE rank <= 200
)
