"""Structured Streaming jobs. Each stores its checkpoint next to its output and can be restarted."""
