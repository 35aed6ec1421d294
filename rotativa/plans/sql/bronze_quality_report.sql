, per_row AS (
  SELECT date, title, newspaper, title_clean, count(*) AS c FROM cleaned GROUP BY date, title, newspaper, title_clean
)
SELECT date, sum(c)::BIGINT AS rows, (sum(c) - count(*))::BIGINT AS repeated_rows,
       sum(CASE WHEN title IS NULL THEN c ELSE 0 END)::BIGINT AS null_titles,
       sum(CASE WHEN title IS NOT NULL AND NOT regexp_matches(title_clean, '[a-z0-9áéíóúñ]') THEN c ELSE 0 END)::BIGINT AS blank_titles,
       sum(CASE WHEN length(title) > 1000 THEN c ELSE 0 END)::BIGINT AS long_titles,
       sum(CASE WHEN regexp_matches(title, '[;"\r\n]') THEN c ELSE 0 END)::BIGINT AS csv_hazards,
       count(DISTINCT newspaper)::BIGINT AS newspapers
FROM per_row GROUP BY date
