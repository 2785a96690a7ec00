"""Preparing text corpora for language-model training: scoring, deduplication, packing and storage."""
