"""Structured Streaming jobs. Their results don't depend on arrival order, batch boundaries or restarts."""
