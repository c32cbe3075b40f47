"""Data quality checks: the pre-load quality gate and diagnostic audits."""
