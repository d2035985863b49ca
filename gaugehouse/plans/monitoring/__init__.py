"""Health monitoring for the topic, its consumers and the metric service."""
