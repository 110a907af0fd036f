"""Data sources: input tables, upload parsers and synthetic linear data."""
