"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- null or duplicate ``doc_id`` values are passed through, with one output row per input row;
- other columns are ignored regardless of name, or passed through when documents are returned;
- empty input produces an empty DataFrame with the normal output schema.
"""
