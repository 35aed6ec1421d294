SELECT d.date, d.newspaper,
       EXISTS (SELECT 1 FROM top_topics t WHERE t.date = d.date AND t.newspaper = d.newspaper) AS has_facts
FROM (SELECT DISTINCT date, newspaper FROM headlines WHERE newspaper IS NOT NULL) d
