"""Sinks for synced tables: Parquet tables, files, databases, messages, documents and graphs."""
