"""Readers with declared schemas, the cleaning of raw feeds, and table sinks."""
