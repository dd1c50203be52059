"""Structured Streaming jobs that consume the address change feed."""
