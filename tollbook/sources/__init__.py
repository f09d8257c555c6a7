"""Data sources and sinks: tables, persisted state, streaming feeds and billing files."""
