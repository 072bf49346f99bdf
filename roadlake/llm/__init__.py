"""Operators that prepare text corpora for training language models.

Each operator reads its documented columns, usually ``doc_id`` and ``text``, and follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row is a document, so duplicate rows produce duplicate results.
- Reports return only their own columns and filters preserve the input schema, so extra columns cannot collide.
- Empty input produces an empty result.
"""

from roadlake.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
