"""Ingestion of raw messages into validated fixes, with quality checks and table maintenance."""
