"""Structured Streaming refresh of the serving tables."""
