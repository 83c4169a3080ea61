"""Operators for preparing text corpora: language, duplicates, extraction, tokens, search and packing."""
