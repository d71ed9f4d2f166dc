"""Structured Streaming ingest of the complaint export."""
