"""Operators that turn a corpus of documents into training data for a language model.

Input DataFrames need a bigint `doc_id` column and a `text` column. Other columns are never read,
regardless of name, and filters pass them through unchanged. Rows that share a `doc_id` are treated
as duplicates, and each operator documents whether it deduplicates them. Nothing else in the
library depends on this package.
"""
