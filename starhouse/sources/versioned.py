"""A versioned Parquet table that can be safely overwritten by a query that reads from it.

Overwriting a path deletes it before the new rows exist, so a failed write would lose the table.
Each version is therefore written to a new subdirectory and becomes visible once Spark marks it
complete. No renames are needed, so this also works on object stores. Assumes a single writer.
"""

from __future__ import annotations

import re
from collections import deque
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources import files
from starhouse.sources.parquet import (
    conform_to_schema,
    create_empty_df,
    is_complete,
    read_parquet,
    write_table,
)

# Number of superseded versions to retain for in-flight readers.
KEPT_VERSIONS = 5

_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class _Version(NamedTuple):
    number: int
    path: str


class VersionedTable:
    """A table backed by the latest committed version under ``path``.

    A writer only cleans up old versions that it wrote. Versions from earlier runs are retained.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: deque[files.ManagedFolder] = deque()

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._newest() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if set), or an empty DataFrame if none."""
        latest = self._newest(before)
        if latest is None:
            return create_empty_df(self._spark, self._schema)
        return read_parquet(self._spark, self._schema, latest.path)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as ``version``, which defaults to the next version number."""
        if version is None:
            latest = self._newest()
            version = latest.number + 1 if latest else 0
        folder = files.ManagedFolder(self._spark, self._path, f"v{version:010d}")
        write_table(conform_to_schema(rows, self._schema), folder.path)
        self._written.append(folder)
        if len(self._written) > KEPT_VERSIONS + 1:
            self._written.popleft().remove()

    def _newest(self, before: int | None = None) -> _Version | None:
        for name in reversed(files.list_child_names(self._spark, self._path)):
            match = _VERSION_PATTERN.fullmatch(name)
            if not match:
                continue
            version = _Version(int(match[1]), f"{self._path}/{name}")
            in_range = before is None or version.number < before
            if in_range and is_complete(self._spark, version.path):
                return version
        return None
