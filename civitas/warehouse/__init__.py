"""Warehouse storage conventions on plain Parquet: versioned snapshots
published by an append-only pointer, and the load audit log."""
