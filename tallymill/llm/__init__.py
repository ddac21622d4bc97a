"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

The operators take a DataFrame with the columns `doc_id` (integer) and `text`. Unless documented otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- each row is a separate document, even if its `doc_id` is null or duplicated;
- other columns are ignored regardless of their names, and the filters pass them through unchanged;
- an empty DataFrame produces an empty result.

Nothing outside this package imports it.
"""
