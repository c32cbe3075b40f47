"""Idempotent sinks that provide exactly-once results even when Spark retries a micro-batch."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhouse.sources import files, versioned
from starhouse.sources.parquet import (
    conform_to_schema,
    create_empty_df,
    is_complete,
    read_parquet,
    write_table,
)

_BATCH_COLUMN = "micro_batch"
_MANIFEST_FILE = "_manifest.json"


class StateTable(versioned.VersionedTable):
    """A table replaced by each micro-batch. A retried batch starts from the same version."""

    def seed(self, df: DataFrame) -> None:
        """Write the initial state for the first micro-batch, unless the table already exists."""
        if not self.exists():
            self.replace(df, version=0)

    def before(self, batch_id: int) -> DataFrame:
        """Read the latest snapshot committed before micro-batch ``batch_id``."""
        return self.read(before=batch_id + 1)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Commit ``df`` as the snapshot after micro-batch ``batch_id``."""
        self.replace(df, version=batch_id + 1)


class LogTable:
    """An append-only table partitioned by micro-batch. A retry overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        write_table(
            conform_to_schema(df, self._schema), self._partition(batch_id), replace=True
        )

    def rows_of(self, batch_id: int) -> DataFrame | None:
        """Return the rows of one micro-batch, or ``None`` if it has not been committed."""
        path = self._partition(batch_id)
        if not is_complete(self._spark, path):
            return None
        return read_parquet(self._spark, self._schema, path)

    def before(self, batch_id: int, since: int = 0) -> DataFrame:
        """Read the micro-batches from ``since`` (inclusive) to ``batch_id`` (exclusive)."""
        files.make_folder(self._spark, self._path)
        df = read_parquet(
            self._spark, f"{self._schema}, {_BATCH_COLUMN} bigint", self._path
        )
        return df.filter(col(_BATCH_COLUMN).between(since, batch_id - 1)).drop(
            _BATCH_COLUMN
        )

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        name_parts = [
            name.partition("=")
            for name in files.list_child_names(self._spark, self._path)
        ]
        last_id = max(
            (int(value) for column, _, value in name_parts if column == _BATCH_COLUMN),
            default=0,
        )
        return self.before(
            last_id + 1
            if is_complete(self._spark, self._partition(last_id))
            else last_id
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_COLUMN}={batch_id}"


class BucketTable:
    """A table partitioned by bucket, where a micro-batch reads and replaces only selected buckets.

    Each commit writes its buckets to a new directory, then a manifest mapping every bucket to its
    current directory. A writer only cleans up superseded buckets that it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own: dict[int, files.ManagedFolder] = {}
        self._superseded: deque[tuple[int, files.ManagedFolder, int]] = deque()

    def read(self) -> DataFrame:
        """Read all rows as of the latest successful commit."""
        return self._scan(self._manifest().items())

    def before(self, batch_id: int, buckets: Sequence[int]) -> DataFrame:
        """Read ``buckets`` as of the latest commit before micro-batch ``batch_id``."""
        manifest = self._manifest(batch_id)
        return self._scan(
            (bucket, manifest[bucket]) for bucket in buckets if bucket in manifest
        )

    def commit(self, batch_id: int, df: DataFrame, buckets: Sequence[int]) -> None:
        """Replace ``buckets`` with ``df``, whose ``bucket`` column must contain each of them."""
        folder = files.ManagedFolder(self._spark, self._path, f"{batch_id:010d}")
        df = conform_to_schema(df, f"{self._schema}, bucket bigint").hint(
            "rebalance", "bucket"
        )
        df.write.partitionBy("bucket").parquet(folder.path)
        manifest = self._manifest(batch_id) | dict.fromkeys(
            buckets, folder.path.rpartition("/")[2]
        )
        files.write_line(
            self._spark,
            f"{folder.path}/{_MANIFEST_FILE}",
            json.dumps([*manifest.items()]),
        )

        self._superseded += [
            (batch_id, self._own[b], b) for b in buckets if b in self._own
        ]
        self._own |= dict.fromkeys(buckets, folder)
        while (
            self._superseded
            and self._superseded[0][0] <= batch_id - versioned.KEPT_VERSIONS
        ):
            _, old_folder, bucket = self._superseded.popleft()
            old_folder.remove_bucket(bucket)

    def _manifest(self, before: int | None = None) -> dict[int, str]:
        for name in reversed(files.list_child_names(self._spark, self._path)):
            path = f"{self._path}/{name}/{_MANIFEST_FILE}"
            in_range = before is None or name < f"{before:010d}"
            if in_range and files.exists(self._spark, path):
                # Skip a truncated manifest: its micro-batch will be retried.
                with suppress(json.JSONDecodeError):
                    return dict(
                        json.loads(files.read_first_line(self._spark, path) or "")
                    )
        return {}

    def _scan(self, bucket_locations: Iterable[tuple[int, str]]) -> DataFrame:
        paths = [
            f"{self._path}/{folder}/bucket={bucket}"
            for bucket, folder in bucket_locations
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
