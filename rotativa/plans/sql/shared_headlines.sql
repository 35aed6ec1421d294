SELECT date, title_clean, count(DISTINCT newspaper)::BIGINT AS newspapers, count(*)::BIGINT AS rows
FROM cleaned
WHERE title_clean IS NOT NULL AND regexp_matches(title_clean, '[a-z0-9áéíóúñ]')
GROUP BY date, title_clean
HAVING count(DISTINCT newspaper) >= 2
