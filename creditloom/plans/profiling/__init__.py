"""Data profiling reports for the loan history."""
