"""Corpus preparation for language-model training: deduplication, search, filters, mixing, formatting."""
