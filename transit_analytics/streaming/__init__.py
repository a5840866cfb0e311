"""Structured Streaming jobs over a landing folder of event-log files."""
