"""File helpers that use the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

_EXPORT_STEM = "part-starhouse"
_MARKERS = ("_SUCCESS", "_temporary")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any paths that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files Spark would read at or under ``path``, sorted by name."""
    df = spark.read.option("recursiveFileLookup", True).text(literal(path))
    return sorted(unquote(uri) for uri in df.inputFiles())


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty line of a UTF-8 file, or ``None`` if there is none."""
    jvm = spark._jvm
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream_reader = jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    with closing(jvm.java.io.BufferedReader(stream_reader)) as reader:
        return next((line for line in iter(reader.readLine, None) if line), None)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to a new UTF-8 file. Raise if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(f"{line}\n", "utf-8"))


def safe_overwrite_writer(
    df: DataFrame,
    path: str,
    part_prefix: str = "part",
    sidecar_files: Sequence[str] = (),
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds only previous output.

    Spark's overwrite mode clears any directory it is given, so this guards against mistyped paths.
    Valid output contains only part files starting with ``part_prefix``, Spark's markers, the files
    named in ``sidecar_files``, and their checksums. Anything else raises ``FileExistsError``.
    """

    def is_output_file(name: str) -> bool:
        name = re.sub(r"^\.(.+)\.crc$", r"\1", name)
        return name.startswith(f"{part_prefix}-") or name in (*_MARKERS, *sidecar_files)

    unexpected = [
        name
        for name in list_child_names(df.sparkSession, path)
        if not is_output_file(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )
    return df.write.mode("overwrite").option("mapreduce.output.basename", part_prefix)


def export_writer(
    df: DataFrame, path: str, sidecar_files: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a ``safe_overwrite_writer`` with an export-specific part file prefix.

    The prefix prevents another job's table from being mistaken for a previous export.
    """
    return safe_overwrite_writer(df, path, _EXPORT_STEM, sidecar_files)


class ManagedFolder:
    """A uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path to write to."""
        return self._path

    def remove(self) -> None:
        """Delete the directory and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_bucket(self, bucket_id: int) -> None:
        """Delete a single ``bucket`` partition from the directory."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._path}/bucket={bucket_id:d}"
        )
        fs.delete(hadoop_path, True)


def scan_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file.

    ``monotonically_increasing_id`` alone is not enough: Spark assigns file splits to tasks by size.
    """
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("record"),
    )
