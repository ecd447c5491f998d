"""Structured Streaming versions of the exports and monthly statistics."""
