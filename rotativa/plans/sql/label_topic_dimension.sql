, tp_staged AS (
  SELECT topic, min(date) AS first_date FROM top_topics GROUP BY topic
), tp_new AS (
  SELECT * FROM tp_staged WHERE topic NOT IN (SELECT topic FROM known_topics WHERE topic IS NOT NULL)
), dim_tp AS (
  SELECT id_topic, topic, creation_date FROM known_topics
  UNION ALL
  SELECT (SELECT coalesce(max(id_topic), 0) FROM known_topics)
         + row_number() OVER (ORDER BY first_date, topic), topic, (first_date || ' 07:00:00+00')::TIMESTAMPTZ
  FROM tp_new
), pieces AS (
  SELECT row_number() OVER () AS title_id, title, string_split(title, ' ') AS pieces FROM headlines WHERE title IS NOT NULL
), words AS (
  SELECT title_id, pieces, place,
         lower(regexp_replace(pieces[place], '[^a-zA-Z0-9áéíóúñÁÉÍÓÚÑ]', '', 'g')) AS token
  FROM (SELECT title_id, pieces, unnest(range(1, len(pieces) + 1)) AS place FROM pieces)
), kept_words AS (
  SELECT title_id, pieces, place, token, lead(place) OVER following AS next_at, lead(token) OVER following AS next_token
  FROM words CROSS JOIN sw WHERE token <> '' AND NOT list_contains(sw.words, token)
  WINDOW following AS (PARTITION BY title_id ORDER BY place)
), written AS (
  SELECT token AS topic, pieces[place] AS written FROM kept_words
  UNION ALL
  SELECT token || ' ' || next_token, array_to_string(pieces[place:next_at], ' ') FROM kept_words WHERE next_at IS NOT NULL
), spelled AS (
  SELECT topic, regexp_replace(regexp_replace(regexp_replace(nfc_normalize(written), '^[^\p{L}\p{Nd}]+', ''),
                               '[^\p{L}\p{Nd}]+$', ''), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g') AS spelling, count(*) AS times
  FROM written WHERE topic IN (SELECT topic FROM dim_tp) GROUP BY ALL
), labels AS (
  SELECT topic, first(spelling ORDER BY times DESC, spelling) AS label, count(*) AS spellings FROM spelled GROUP BY topic
)
SELECT id_topic::BIGINT AS id_topic, topic, label, coalesce(spellings, 0)::BIGINT AS spellings
FROM dim_tp LEFT JOIN labels USING (topic)
