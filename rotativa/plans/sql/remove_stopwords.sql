SELECT date, newspaper, title, tokens_clean FROM silver
