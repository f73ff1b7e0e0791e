"""Structured Streaming versions of the continuous loads."""
