"""Column expressions for row-level computations."""
