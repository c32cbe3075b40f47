"""Readers and writers: Parquet tables, CSV deliveries, legacy files, JSON and JDBC."""
