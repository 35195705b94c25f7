"""Structured Streaming jobs that keep summaries and scores current."""
