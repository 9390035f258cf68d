"""Readers for extracts and landing files, plus table storage, catalog registration and export."""
