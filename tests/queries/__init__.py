"""Check each named query against an independent reference on sample, edge-case and empty data."""
