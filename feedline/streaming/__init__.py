"""Structured Streaming ingest of landing folders."""
