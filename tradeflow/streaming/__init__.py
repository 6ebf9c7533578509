"""Structured Streaming jobs: medallion layers, publishing, and incrementally maintained tables."""
