"""Corpus preprocessing for language model training: filtering, deduplication and tokenisation.

Operators take and return DataFrames. A documents table has at least ``doc_id`` and ``text``. The
rules below apply to all operators; each documents its own handling of null and empty texts.

- Texts are processed whole. Task memory scales with the longest text, not the size of the table.
- A document is identified by its id and text together. Rows that match on both are duplicates of
  one document and get the same result. A null id is treated like any other id.
- Extra columns pass through. An input column with the same name as a result column is overwritten.
- Empty input produces empty output.
"""
