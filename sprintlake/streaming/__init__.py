"""Incremental cleaning and summaries with Structured Streaming."""
