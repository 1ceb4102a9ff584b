"""Structured Streaming jobs and their sources and sinks."""
