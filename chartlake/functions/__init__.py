"""Column expressions for text, timestamps, paths, JSON and engagement ratios."""
