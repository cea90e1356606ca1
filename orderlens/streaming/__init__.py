"""Structured Streaming queries that keep stored tables up to date between batch runs.

Late data is always accepted, so no query uses a watermark. Every query checkpoints to the store,
and every write is idempotent when its micro-batch is replayed, so a restarted query neither
loses nor duplicates rows.

Spark disables adaptive query execution for stateful streams, so it would not split a skewed order
key in a join. Queries that join therefore keep their state in stored tables and run each micro-batch
as a regular batch job. Queries that only aggregate use Spark's state store.
"""
