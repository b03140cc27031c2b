"""Column expressions for casts, string keys, JSON validation and per-row geometry."""
