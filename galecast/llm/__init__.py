"""Preparation of text corpora for language-model training: duplicates, filters, scans, shards, tokens."""
