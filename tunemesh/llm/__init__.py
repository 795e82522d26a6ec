"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and packing.

Operators take a DataFrame with `doc_id` and `text` (or `vec_id` and `embedding`). Those that add columns preserve the
input columns, overwriting any with the same name; those that return a new table ignore extra columns.
"""
