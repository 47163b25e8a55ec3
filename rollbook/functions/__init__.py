"""Column expressions for scalar transformations and checks."""
