"""Structured Streaming forms of the decoding and trip jobs."""
