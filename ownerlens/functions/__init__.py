"""Column expressions: vocabularies, text rules and register rules."""
