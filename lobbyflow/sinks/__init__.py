"""Sinks for Parquet tables, text lines and exactly-once incremental output."""
