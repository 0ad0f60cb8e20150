"""Column expressions and small batch helpers used by the operators."""
