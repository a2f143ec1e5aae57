"""Text operations for preparing language-model training data."""
