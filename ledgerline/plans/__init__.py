"""Composed reports: both pricing methods, final reports, audits, restatements, replay, refresh."""
