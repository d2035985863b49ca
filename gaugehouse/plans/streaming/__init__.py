"""Streaming metrics, alerts and serving tables."""
