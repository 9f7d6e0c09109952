"""Structured Streaming variants of the landing jobs."""
