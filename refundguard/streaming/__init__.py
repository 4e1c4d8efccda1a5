"""Structured Streaming versions of the ingest, lifetime-feature and label jobs."""
