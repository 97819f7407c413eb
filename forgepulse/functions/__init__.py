"""Column expressions for JSON values, UTC timestamps, names and sort keys."""
