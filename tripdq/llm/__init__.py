"""Preparing text and embeddings for model training: filtering, deduplication, tokens, packing."""
