"""Readers of landed files and the persisted state tables."""
