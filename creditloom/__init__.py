"""Loan-default analytics on Spark, from CSV ingestion to real-time application scoring."""

__version__ = "0.1.0"
