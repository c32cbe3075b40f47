"""Models trained on the fact table and evaluated on held-out data."""
