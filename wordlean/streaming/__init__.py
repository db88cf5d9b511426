"""Structured Streaming jobs that incrementally update cleaned lines, counts and lookup answers."""
