"""Structured Streaming jobs that keep published results up to date and resume after a restart."""
