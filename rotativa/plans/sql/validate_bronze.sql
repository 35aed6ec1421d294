, flagged AS (
  SELECT date, title, newspaper,
    CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(date, '%Y-%m-%d') IS NULL
              OR strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') <> date THEN 'bad_date'
         WHEN newspaper IS NULL THEN 'null_newspaper'
         WHEN title IS NULL THEN 'null_title'
         WHEN NOT regexp_matches(title_clean, '[a-z0-9áéíóúñ]') THEN 'blank_title'
         WHEN length(title) > 1000 THEN 'long_title' END AS problem
  FROM cleaned
)
SELECT * FROM flagged WHERE problem IS NOT NULL
