"""Text operators for preparing training data, and their queries."""
