"""Text corpus preparation for language model training; see the README in this directory.

Operators take and return DataFrames. They expect ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Texts are always processed whole, so a task needs enough memory for the longest one.
- Duplicate rows are processed once per occurrence, unless the operator's purpose is deduplication.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and pass the others through.
- Results depend on the input rows and the seed, never on row order or partitioning.

Nothing else in the library imports this package.
"""
