, named AS (SELECT * FROM topic_counts WHERE topic <> '' AND topic NOT LIKE ' %' AND topic NOT LIKE '% '),
agendas AS (SELECT date, newspaper, list(topic) AS topics
            FROM (SELECT *, rank() OVER (PARTITION BY date, newspaper ORDER BY topic_count DESC) AS place FROM named)
            WHERE place <= 10 GROUP BY date, newspaper)
SELECT a.date, a.newspaper AS newspaper_a, b.newspaper AS newspaper_b, len(list_intersect(a.topics, b.topics)) AS shared,
       len(list_distinct(a.topics || b.topics)) AS combined, shared / combined AS overlap
FROM agendas a JOIN agendas b ON a.date = b.date AND a.newspaper < b.newspaper
