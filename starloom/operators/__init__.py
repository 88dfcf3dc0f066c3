"""DataFrame operators: cleaning, categories, dimensions, facts and ranking."""
