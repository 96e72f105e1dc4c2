"""Structured Streaming versions of the staging and curated jobs."""
