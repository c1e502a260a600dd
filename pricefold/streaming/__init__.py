"""Structured Streaming versions of the silver load, the daily summaries and the feature table."""
