"""Column-level helpers: word-boundary patterns, dates, tuple text, layer documents, HTML parsing."""
