, occ AS (
  SELECT date, newspaper, topic, count(*)::BIGINT AS occurrences
  FROM (SELECT date, newspaper, unnest(list_concat(tokens_clean, bigrams)) AS topic FROM silver WHERE newspaper IS NOT NULL)
  GROUP BY date, newspaper, topic
), hl AS (
  SELECT date, newspaper, topic, count(*)::BIGINT AS headlines
  FROM (SELECT date, newspaper, unnest(list_distinct(list_concat(tokens_clean, bigrams))) AS topic FROM silver WHERE newspaper IS NOT NULL)
  GROUP BY date, newspaper, topic
)
SELECT o.date, o.newspaper, o.topic, h.headlines, o.occurrences
FROM occ o JOIN hl h ON o.date = h.date AND o.newspaper = h.newspaper AND o.topic = h.topic
