"""Structured Streaming versions of the trace jobs."""
