"""Structured Streaming jobs for the two lake ingestion stages and continuously updated tables."""
