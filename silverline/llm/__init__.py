"""Preparation of training data for language models: deduplication, scoring, mixing, packing and search."""
