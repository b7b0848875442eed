"""Streaming versions of the sync jobs."""

__all__ = []
