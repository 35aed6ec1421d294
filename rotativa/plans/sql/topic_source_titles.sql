SELECT date, newspaper, topic, title, count(DISTINCT row_id)::BIGINT AS headlines, count(*)::BIGINT AS occurrences
FROM (SELECT row_id, date, newspaper, title, unnest(list_concat(tokens_clean, bigrams)) AS topic
      FROM (SELECT *, row_number() OVER () AS row_id FROM silver))
JOIN top_topics USING (date, newspaper, topic)
GROUP BY ALL
