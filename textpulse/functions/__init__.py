"""Column expressions: patterns, JSON payload checks and time helpers."""
