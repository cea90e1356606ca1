"""NumPy helpers that fit one small model inside a task: on a fixed-size sample, or on one monthly series."""
