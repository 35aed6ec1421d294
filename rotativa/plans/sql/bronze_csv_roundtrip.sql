SELECT date, title, newspaper FROM headlines
