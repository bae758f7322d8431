"""Structured Streaming versions of the data lake jobs, for continuously arriving data."""
