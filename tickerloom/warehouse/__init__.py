"""Warehouse storage layer: Parquet tables with declared schemas, atomic writes and key-based merges."""
