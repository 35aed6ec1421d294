SELECT topic, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days
FROM (SELECT topic, date, date::DATE - row_number() OVER (PARTITION BY topic ORDER BY date)::INT AS run
      FROM (SELECT DISTINCT topic, date FROM top_topics WHERE strftime(try_cast(date AS DATE), '%Y-%m-%d') = date))
GROUP BY topic, run
