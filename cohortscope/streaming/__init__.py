"""Structured Streaming jobs and incrementally maintained tables."""
