"""Incrementally update tables and files with Structured Streaming."""
