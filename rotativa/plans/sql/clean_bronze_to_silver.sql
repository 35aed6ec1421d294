SELECT date, title, newspaper, title_clean, tokens, tokens_clean, bigrams FROM silver
