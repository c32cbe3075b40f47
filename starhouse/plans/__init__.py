"""End-to-end pipelines that chain ingestion, validation, loading and maintenance."""
