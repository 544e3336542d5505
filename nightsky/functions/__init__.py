"""Column expressions and vectorised pixel helpers."""
