"""Exact Jaccard similarity self-join of documents over word shingles, using T-occurrence search."""
