"""Structured Streaming ingestion of web logs and running hourly counts."""
