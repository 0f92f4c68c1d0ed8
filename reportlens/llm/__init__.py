"""Preparing text corpora for training language models: cleaning, deduplication, tokens and packing."""
