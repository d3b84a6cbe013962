"""Structured Streaming jobs that keep per-log results current as event-log lines arrive."""
