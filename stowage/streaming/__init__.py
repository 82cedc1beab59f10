"""Structured Streaming sources and table sinks."""
