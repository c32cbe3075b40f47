"""Exceptions raised when a delivery is rejected."""

from __future__ import annotations


class DeliveryRejectedError(ValueError):
    """A delivery cannot be loaded. ``reason`` is a short, stable code for reports and alerts."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


class MissingColumnsError(DeliveryRejectedError):
    """A file or raw table is missing required columns."""

    def __init__(self, source: str, names: list[str]) -> None:
        super().__init__("columns", f"{source} lacks the columns {', '.join(names)}")
        self.names = names


class NullKeysError(DeliveryRejectedError):
    """Some rows have a null id or timestamp and cannot be stored."""

    def __init__(self, rows: int) -> None:
        super().__init__("missing_keys", f"{rows} rows lack an id or a time")
        self.rows = rows


class QualityCheckError(DeliveryRejectedError):
    """Quality checks failed. ``violations`` maps each failed check to its failing row count."""

    def __init__(self, reason: str, violations: dict[str, int]) -> None:
        summary = ", ".join(f"{name} ({count})" for name, count in violations.items())
        super().__init__(reason, f"failed checks: {summary}")
        self.violations = violations
