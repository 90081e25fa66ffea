"""Structured Streaming jobs that incrementally update tables and alerts as files arrive."""
