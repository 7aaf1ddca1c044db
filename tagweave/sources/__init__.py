"""Readers and writers: source tables, catalog-driven scans, bulk files, sinks."""
