"""Structured Streaming jobs that keep customer profiles and data-quality counts current."""
