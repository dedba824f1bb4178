"""Structured Streaming jobs over the channel topic."""
