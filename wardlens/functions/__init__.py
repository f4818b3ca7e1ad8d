"""Column expressions. All use built-in Spark functions and return null instead of failing on invalid input."""
