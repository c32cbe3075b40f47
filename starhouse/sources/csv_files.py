"""Read and write UTF-8 CSV with headers. Quotes are escaped by doubling, not by backslashes."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    from_csv,
    inline,
    lit,
    ltrim,
    size,
    when,
)

from starhouse.functions.records import parse_csv_fields, is_blank
from starhouse.operators.reshape import union_all
from starhouse.sources import files
from starhouse.sources.csv_lines import (
    FileLayout,
    detect_file_layouts,
    read_multiline_records,
)
from starhouse.sources.parquet import counted

Header = tuple[str, ...]

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
COMMON_NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CORRUPT_RECORD_COLUMN = "_ragged_record"
_CSV_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}


class _ReadMode(Enum):
    """Strategy for finding record boundaries in a file."""

    BY_LINE = auto()
    BY_JOINING_LINES = auto()
    # A small or compressed file is read by a single task anyway, so use Spark's multiLine parser.
    WHOLE = auto()

    @classmethod
    def of(cls, layout: FileLayout) -> _ReadMode:
        if layout.line_per_record:
            return cls.BY_LINE
        return cls.BY_JOINING_LINES if layout.split else cls.WHOLE


class CsvInput:
    """A set of CSV files, each read in parallel and mapped to columns by its own header.

    Spark's reader uses one header for the whole scan, matches names case-insensitively, and must
    know up front whether fields contain line breaks. This class pre-scans the lines and groups the
    files by header and read mode. A file's byte-order mark is not treated as part of its header.
    """

    def __init__(
        self, spark: SparkSession, groups: dict[tuple[Header, _ReadMode], list[str]]
    ) -> None:
        self._spark = spark
        self._groups = groups

    @classmethod
    def of_files(cls, spark: SparkSession, paths: Sequence[str]) -> CsvInput:
        """Create an input from the given files, skipping empty ones."""
        groups = defaultdict(list)
        for layout in detect_file_layouts(spark, paths) if paths else []:
            header = tuple(next(csv.reader([layout.header])) or [""])
            groups[header, _ReadMode.of(layout)].append(layout.path)
        return cls(spark, groups)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> CsvInput:
        """Create an input from a file or a directory tree. Raise if the path does not exist."""
        files.require_paths(spark, path)
        return cls.of_files(spark, files.list_data_files(spark, path))

    @property
    def headers(self) -> list[Header]:
        """The distinct headers of the files."""
        return list(dict.fromkeys(header for header, _ in self._groups))

    def split_by_columns(self, required: Iterable[str]) -> tuple[CsvInput, CsvInput]:
        """Split the files into those that have all ``required`` columns and those that do not."""
        complete, incomplete = {}, {}
        for (header, mode), paths in self._groups.items():
            (complete if set(header).issuperset(required) else incomplete)[
                header, mode
            ] = paths
        return CsvInput(self._spark, complete), CsvInput(self._spark, incomplete)

    def read(
        self,
        columns: Sequence[str],
        na_values: Sequence[str] = (),
        keep_empty: bool = False,
    ) -> DataFrame:
        """Read the non-blank records, with ``columns`` as strings plus ``extra`` and ``row_id``.

        A field is null if it is missing from the header or record, matches one of ``na_values``,
        or is empty and ``keep_empty`` is false. ``extra`` maps the remaining column names to their
        values, and ``row_id`` sorts the records in file order.
        """
        groups = self._groups or {(tuple(columns), _ReadMode.BY_LINE): []}
        return union_all(
            _map_columns(
                self._parse(header, mode, paths), header, columns, na_values, keep_empty
            )
            for (header, mode), paths in groups.items()
        )

    def _parse(self, header: Header, mode: _ReadMode, paths: list[str]) -> DataFrame:
        """Parse the files into the header's columns, the corrupt-record column and ``row_id``."""
        schema = ", ".join(
            f"`{name}` string"
            for name in [*_safe_column_names(header), _CORRUPT_RECORD_COLUMN]
        )
        if mode is _ReadMode.BY_JOINING_LINES:
            records = read_multiline_records(self._spark, paths)
            # Use a generator to parse once; a plain column would be re-evaluated in later filters.
            return records.select(
                inline(array(from_csv("text", schema, _CSV_OPTIONS))), "row_id"
            )
        reader = self._spark.read.schema(schema).options(**_CSV_OPTIONS, header=True)
        records = reader.csv(
            list(map(files.literal, paths)), multiLine=mode is _ReadMode.WHOLE
        )
        return records.withColumn("row_id", files.scan_position())


def _map_columns(
    records: DataFrame,
    header: Header,
    columns: Sequence[str],
    na_values: Sequence[str],
    keep_empty: bool,
) -> DataFrame:
    safe_names = _safe_column_names(header)
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    field_count = size(parse_csv_fields(ltrim(corrupt_record, lit("\r\n"))))

    def get_field(name: str) -> Column:
        if name not in header:
            return lit(None).cast("string")
        text = col(safe_names[header.index(name)])
        if keep_empty:
            text = coalesce(
                text,
                when(corrupt_record.isNull() | (field_count > header.index(name)), ""),
            )
        return when(~text.isin(*na_values), text) if na_values else text

    # A line of spaces parses as one field, so it is a corrupt record under a multi-column header.
    first_field = col(safe_names[0])
    is_blank_record = is_blank(first_field) & is_blank(
        corrupt_record if len(safe_names) > 1 else first_field
    )
    extra_names = [
        name for name in dict.fromkeys(header) if name and name not in columns
    ]
    extra = create_map(
        *(expr for name in extra_names for expr in (lit(name), get_field(name)))
    )
    return records.filter(~is_blank_record.eqNullSafe(True)).select(
        *(get_field(name).alias(name) for name in columns),
        extra.cast("map<string,string>").alias("extra"),
        "row_id",
    )


def _safe_column_names(header: Header) -> list[str]:
    """Return the header names if they are safe as Spark columns, otherwise positional names."""
    all_alphanumeric = all(name.isascii() and name.isalnum() for name in header)
    if all_alphanumeric and len({name.lower() for name in header}) == len(header):
        return list(header)
    return [f"field{position}" for position in range(len(header))]


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV part files, each with a header, and return the row count."""
    observed_df, observation = counted(rows)
    files.export_writer(observed_df, path).csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]
