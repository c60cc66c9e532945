"""Column expressions for times and numbers. All are built-in functions and never raise on data."""
