"""Sinks for keyed Parquet tables and named files. Writes are always safe to retry."""
