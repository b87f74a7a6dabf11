"""Structured Streaming jobs over files landing in the lake."""
