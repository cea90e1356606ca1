"""Ingestion of raw CSV records."""
