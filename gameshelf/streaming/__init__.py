"""Structured Streaming jobs that monitor a directory and update stored tables with exactly-once semantics."""
