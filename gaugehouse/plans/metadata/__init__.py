"""Warehouse-wide reports and cleanup planning for snapshots and data files."""
