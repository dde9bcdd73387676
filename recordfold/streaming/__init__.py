"""Structured Streaming jobs that keep results current as dump files and documents arrive."""
