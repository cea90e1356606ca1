"""Streaming queries that process all available input."""
