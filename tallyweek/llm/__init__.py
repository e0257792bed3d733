"""Corpus preparation for language model training: filtering, deduplication, search, archives and tokenization."""
