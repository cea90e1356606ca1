"""Quantiles and interquartile range (IQR) fences."""
