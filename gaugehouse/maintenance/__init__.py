"""Batch jobs that modify stored tables: loads, rewrites, compaction, retention and cleanup."""
