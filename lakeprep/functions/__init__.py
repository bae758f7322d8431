"""Column expressions for parsing, exact arithmetic, text normalization and geometry."""
