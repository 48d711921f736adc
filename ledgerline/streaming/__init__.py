"""Structured Streaming versions of the landing and consolidation jobs."""
