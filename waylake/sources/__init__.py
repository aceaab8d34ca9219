"""Readers and writers for input tables, the message topic, lake layers and raw files."""
