"""Operators for preparing text corpora: language, duplicates, mixing, tokens, search, web pages and archives."""
