"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees."""
