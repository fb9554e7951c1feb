"""Training, scoring and evaluation of machine learning models on warehouse data."""
