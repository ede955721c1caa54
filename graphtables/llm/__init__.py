"""Preparing text corpora for language-model training: duplicates, extraction, filters, tokens."""
