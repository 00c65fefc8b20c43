"""Preparing text corpora for model training: filtering, deduplication, tokenization, extraction."""
