"""Isolation forest scoring and combined anomaly detection using both detectors."""
