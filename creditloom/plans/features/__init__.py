"""Loan data cleaning and feature engineering."""
