"""Column expressions for batch and streaming DataFrames, using only Spark built-in functions."""
