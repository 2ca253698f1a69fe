"""Corpus preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Annotation operators preserve all input rows and columns, except that an output
column overwrites an input column of the same name. See `README.md` in this directory for an overview.
"""
