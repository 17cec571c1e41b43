"""Column expressions: cell parsing and exact decimal rounding."""
