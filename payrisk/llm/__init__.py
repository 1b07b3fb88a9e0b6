"""Text corpus preprocessing for language model training.

The operators take document DataFrames with ``doc_id`` and ``text`` columns, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces its own output, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. Other columns are never read.

Nothing else in the library depends on this package.
"""
