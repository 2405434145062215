"""Model evaluation based on logged predictions."""
