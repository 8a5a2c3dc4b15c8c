"""Structured Streaming jobs that keep per-entity latest versions and their counts current."""
