"""DataFrame operators: cleaning, counting, ranking, star loads, similarity and models."""
