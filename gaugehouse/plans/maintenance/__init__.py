"""Event table maintenance: creation, loading, schema evolution and rewrites."""
