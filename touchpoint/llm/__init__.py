"""Preprocess text corpora for language model training.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Operators pass all
other columns through. An output column overwrites any input column with the same name.
"""
