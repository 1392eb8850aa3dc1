"""Readers and writers: stored tables, delivered CSV lines and files, versioned sinks."""
