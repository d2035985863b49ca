"""Ingestion, metrics and table maintenance for AI model call telemetry, on Apache Spark."""

__version__ = "0.1.0"
