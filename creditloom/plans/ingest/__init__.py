"""Ingestion of source files and subsequent extracts into the bronze and silver layers."""
