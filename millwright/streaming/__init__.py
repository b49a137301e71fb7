"""Structured Streaming jobs over sensor readings arriving as files."""
