"""Data sources: table definitions, file format readers and the shared workspace."""
