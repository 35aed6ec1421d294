SELECT date, newspaper, title, tokens, len(tokens)::INT AS n_tokens FROM tokenized
