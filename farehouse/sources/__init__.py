"""Readers and writers: export tables, JSON export documents, CSV extracts, stage tables."""
