"""Structured Streaming jobs. Each takes a stream, its sinks and ``StreamSettings``, and starts without blocking."""
