"""DataFrame transforms that clean, parse, tokenize, count, rank and join."""
