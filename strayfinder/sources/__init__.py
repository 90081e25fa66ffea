"""Readers, writers and storage for job results."""
