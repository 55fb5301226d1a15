"""Column expressions: text, CSV fields, paths, metrics and weighted scores."""
