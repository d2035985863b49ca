"""Governed metrics and their access control."""
