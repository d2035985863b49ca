"""Checkpointed Structured Streaming jobs over message topics, with exactly-once semantics."""
