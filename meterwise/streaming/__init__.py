"""Continuous forms of the load and of the store-fed reports (Structured Streaming)."""
