"""Structured Streaming jobs that consume the topics and the change log."""
