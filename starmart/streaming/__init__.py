"""Structured Streaming jobs that keep counters and session summaries current."""
