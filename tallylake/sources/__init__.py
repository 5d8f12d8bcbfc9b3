"""Data sources and sinks: topics, tables, datasets and shared scratch storage."""
