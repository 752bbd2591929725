"""Structured Streaming jobs over the ratings table read in arrival order."""
