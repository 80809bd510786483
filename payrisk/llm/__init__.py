"""Corpus preparation for language-model training: filtering, deduplication, privacy,
mixing, search and tokenisation of document and embedding tables."""
