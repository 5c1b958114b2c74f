"""The storage layer: Parquet tables, catalog registration and table maintenance."""
