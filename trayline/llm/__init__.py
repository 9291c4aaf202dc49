"""Text corpus preprocessing for language model training.

A corpus is a table of documents with the columns ``doc_id``, ``text``, ``lang`` and ``source``.
Each operator documents the columns it reads. These conventions apply throughout:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text has no words. Text is never truncated, regardless of length.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. An operator that adds a column replaces one of the same name.
"""
