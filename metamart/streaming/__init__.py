"""Structured Streaming jobs that process uploads as they arrive."""
