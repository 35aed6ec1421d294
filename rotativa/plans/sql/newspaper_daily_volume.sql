SELECT date, newspaper, count(*)::BIGINT AS rows, count(DISTINCT title)::BIGINT AS distinct_titles,
       sum(CASE WHEN title IS NULL OR len(list_filter(tokens_clean, lambda x: x <> '')) = 0 THEN 1 ELSE 0 END)::BIGINT AS empty_titles,
       sum(len(tokens_clean))::BIGINT AS kept_tokens, sum(len(bigrams))::BIGINT AS bigrams
FROM silver GROUP BY date, newspaper
