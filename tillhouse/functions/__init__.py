"""Column expressions for string parsing, timestamp arithmetic and exact ratios."""
