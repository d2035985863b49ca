"""Dashboard and reporting queries over the full event table."""
