"""Corpus preparation for language-model training: filtering, deduplication, tokenisation and I/O.

Row-wise operators preserve all input columns and append their own. An output column replaces any
input column with the same name. No other column names are reserved.
"""
