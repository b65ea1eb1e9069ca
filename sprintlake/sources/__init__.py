"""Readers, writers, catalog tables and output locations."""
