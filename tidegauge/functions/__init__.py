"""Column expressions for window arithmetic, event times, JSON and numeric values."""
