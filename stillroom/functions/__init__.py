"""Column expressions for value-level rules."""
