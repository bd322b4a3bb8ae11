"""Structured Streaming jobs over checkout lines landing as files."""
