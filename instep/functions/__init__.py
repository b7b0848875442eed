"""Column expressions: JSON, text, time and identifiers."""
