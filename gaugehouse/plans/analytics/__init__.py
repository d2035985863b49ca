"""Analytical queries on latency, usage and incidents."""
