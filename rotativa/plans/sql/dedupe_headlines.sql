SELECT date, newspaper, title, count(*)::BIGINT AS copies FROM headlines GROUP BY date, newspaper, title
