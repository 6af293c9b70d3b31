"""Column expressions and registered user functions."""
