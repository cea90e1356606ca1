"""Storage I/O: raw tables, CSV files, stored results and scratch space."""
