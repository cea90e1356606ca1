"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables and returns a DataFrame.

Queries are grouped by topic. Those that write data use a temporary store; the jobs and streams
they call also accept a persistent one. If a result can be expressed in plain SQL, the equivalent
definition is in a ``.sql`` file next to the query.
"""
