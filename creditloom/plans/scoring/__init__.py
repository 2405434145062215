"""Scoring loans and applications with saved models."""
