"""Structured Streaming jobs over register captures arriving as files."""
