"""Incremental ingest over a file stream and streaming feed views kept exactly once."""
