"""Preparation of text corpora for model training: filters, deduplication, tokens, packing and sharding."""
