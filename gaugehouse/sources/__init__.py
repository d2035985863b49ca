"""Data sources and sinks: topics, tables, exported datasets and scratch space."""
