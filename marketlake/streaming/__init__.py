"""Structured Streaming versions of the cleaning and the live tables built on it."""
