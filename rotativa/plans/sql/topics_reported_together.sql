, heads AS (SELECT date, title_clean, any_value(tokens_clean) AS t FROM silver WHERE title_clean IS NOT NULL GROUP BY ALL),
held AS (SELECT DISTINCT date, title_clean, topic FROM (SELECT date, title_clean, unnest(t) AS topic FROM heads)
         JOIN (SELECT DISTINCT date, topic FROM top_topics WHERE topic <> '' AND NOT contains(topic, ' ')) USING (date, topic)),
single AS (SELECT date, topic, count(*) AS n FROM held GROUP BY ALL),
daily AS (SELECT date, count(*) AS n FROM heads GROUP BY ALL),
pairs AS (SELECT a.date, a.topic AS topic_a, b.topic AS topic_b, count(*) AS together
          FROM held a JOIN held b ON a.date = b.date AND a.title_clean = b.title_clean AND a.topic < b.topic GROUP BY ALL)
SELECT p.date, topic_a, topic_b, together, a.n AS headlines_a, b.n AS headlines_b, together * d.n / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.date = p.date AND a.topic = topic_a
JOIN single b ON b.date = p.date AND b.topic = topic_b JOIN daily d ON d.date = p.date
