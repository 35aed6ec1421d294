SELECT date, newspaper, title, title_clean FROM cleaned
