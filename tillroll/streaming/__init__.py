"""Structured Streaming jobs over invoice lines as they arrive."""
