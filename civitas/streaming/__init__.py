"""Structured Streaming jobs: amendment extracts arriving as files."""
