"""Structured Streaming jobs over arriving till exports."""
