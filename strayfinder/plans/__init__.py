"""Batch jobs: each reads its input tables, applies operators and returns or writes a result."""
