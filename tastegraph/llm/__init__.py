"""Preparation of language-model training data: deduplication, filtering, masking, tokens and packing."""
