"""Data quality checks: dead letters, duplicates, drift and outliers."""
