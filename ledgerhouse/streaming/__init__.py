"""Structured Streaming loaders for app events."""
