"""Structured Streaming jobs that can be stopped, resumed and retried without changing results."""
