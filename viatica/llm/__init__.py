"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and archiving.

Unless noted otherwise, operators take a DataFrame with ``doc_id`` and ``text``. Every row is a document, including
duplicates and rows with a null ID. Extra columns are ignored or passed through unchanged, regardless of their names.
"""
