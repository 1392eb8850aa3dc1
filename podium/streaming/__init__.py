"""Structured Streaming loaders for landed delivery files."""
