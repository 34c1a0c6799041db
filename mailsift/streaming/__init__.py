"""Structured Streaming jobs and the versioned model store."""
