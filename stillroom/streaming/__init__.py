"""Structured Streaming jobs that keep tables up to date while a download is running."""
