"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A row with a null or duplicate ``doc_id`` is a regular document and gets its own output row.
- An empty corpus produces an empty result with the usual schema.
- Extra columns are never read, so their names cannot collide. Filters pass them through unchanged.
"""
