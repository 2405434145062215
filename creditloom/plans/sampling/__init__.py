"""Splitting and resampling loans for training and testing."""
