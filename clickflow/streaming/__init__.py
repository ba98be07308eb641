"""Structured Streaming jobs. Their transforms are the batch ones, unchanged."""
