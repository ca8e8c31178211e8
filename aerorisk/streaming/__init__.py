"""Structured Streaming jobs, their result tables and the long-running app."""
