"""Structured Streaming jobs for the three pipeline layers and the live tables."""
