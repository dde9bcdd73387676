"""Column expressions: timestamps, measures and JSON text."""
