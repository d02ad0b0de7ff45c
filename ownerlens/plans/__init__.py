"""Batch jobs that chain operators and persist their results."""
