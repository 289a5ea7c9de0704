"""Structured Streaming forms of the feed and registry jobs."""
