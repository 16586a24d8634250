"""Structured Streaming jobs that keep bronze, silver and statistics current."""
