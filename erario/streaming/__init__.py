"""Streaming forms of the landing jobs."""
