"""Column expressions: categories, photo links, classifications, formatting."""
