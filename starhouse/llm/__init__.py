"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are read in full. Task memory is bounded by a few megabytes of text or the longest text.
- Every input row gets its own result, including duplicates and rows with a null ``doc_id``.
- Reports return ``doc_id`` and their own columns. Filters and rewrites preserve the input
  columns. Extra columns never affect a result, regardless of their names or values.
- Empty input produces an empty DataFrame with the usual schema.
"""
