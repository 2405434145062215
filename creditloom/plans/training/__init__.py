"""Training, tuning and comparing loan default models."""
