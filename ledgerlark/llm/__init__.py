"""Operators for preparing text corpora for language-model training, and the queries that apply them."""
