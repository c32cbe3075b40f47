"""Parquet-backed star schema: tables, loading, maintenance, import and export."""
