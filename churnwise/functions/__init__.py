"""Column expressions: text normalization, parsing, bands and rounding."""
