"""Structured Streaming jobs over field uploads."""
