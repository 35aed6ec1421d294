SELECT date, newspaper, title, bigrams FROM silver
