"""Structured Streaming jobs that keep weekly sales current as posting lines arrive."""
