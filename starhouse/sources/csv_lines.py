"""Detect CSV record boundaries using a splittable line scan.

A quoted field can contain line breaks, so a task that starts mid-file cannot tell whether it is
inside quotes. However, each line either preserves the quote state, toggles it or sets it to a
fixed value, and the same holds for a block of lines. Composing these transitions gives the state
at every block boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    instr,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starhouse.functions.records import has_unclosed_quote
from starhouse.operators.reshape import union_all
from starhouse.scratch import materialize
from starhouse.sources import files

_BLOCK_KEYS = ["file", "block"]
_EMPTY_LINES = ["", "\r"]


class FileLayout(NamedTuple):
    """The detected layout of a CSV file.

    ``header`` is the first non-empty line. The flags indicate whether the file has one record per
    line and whether it is read in multiple splits.
    """

    path: str
    header: str
    line_per_record: bool
    split: bool


def detect_file_layouts(spark: SparkSession, paths: Sequence[str]) -> list[FileLayout]:
    """Detect the layout of each non-empty file in a single parallel scan."""
    line = col("line")
    is_first_block = col("block") == 0
    # Spark's line reader would also split on a bare CR and skip lines of only control characters.
    has_bare_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    only_control_chars = (line < "!") & line.rlike(r"\A(?! *\r?\z)[\x00-\x20]*+\z")
    file_summaries = (
        _scan_lines(spark, paths)
        .withColumn(
            "irregular", has_unclosed_quote(line) | has_bare_cr | only_control_chars
        )
        .filter(is_first_block | col("irregular"))
        .groupBy("file", "split")
        .agg(min_by(line, _header_candidate()), collect_set("irregular"))
    )
    layouts = []
    for file_uri, is_split, first_line, irregular_flags in sorted(
        file_summaries.collect()
    ):
        if first_line or is_split:
            # With CR-only line endings, the first "line" is the whole file.
            header, _, rest = (first_line or "").partition("\r")
            line_per_record = bool(header.strip()) and not any(irregular_flags)
            layouts.append(
                FileLayout(
                    unquote(file_uri), header, line_per_record, is_split and not rest
                )
            )
    return layouts


def read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``text`` and ``row_id`` for each non-header record, reassembling multiline records.

    Only lines containing quotes are sorted, and only lines of multiline records are grouped.
    """
    # Materialize because two scans of the same file may split it into different blocks.
    lines = materialize(_scan_lines(spark, paths), "csv-lines")
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        F.min("record").alias("first"),
        F.max("record").alias("last"),
        F.min(_header_candidate()).alias("header"),
    )
    blocks = materialize(blocks, "csv-blocks")
    record_numbers = materialize(
        _number_multiline_records(lines, blocks), "csv-records"
    )

    multiline_records = (
        lines.join(record_numbers, "record")
        .groupBy("file", "number")
        .agg(sort_array(collect_list(struct("block", "record", "line"))).alias("parts"))
        .withColumns({"start": col("parts")[0], "line": array_join("parts.line", "\n")})
        .select("file", "start.block", "start.record", "line")
    )
    line = col("line")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return (
        union_all(
            [lines.join(record_numbers, "record", "left_anti"), multiline_records]
        )
        .join(broadcast(blocks.selectExpr("header AS record")), "record", "left_anti")
        .filter(~line.isin(_EMPTY_LINES))
        .select(text.alias("text"), struct(*_BLOCK_KEYS, "record").alias("row_id"))
    )


def _number_multiline_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign the same ``number`` to all lines that belong to one multiline record."""
    line = col("line")
    end_states = {
        "if_out": has_unclosed_quote(line),
        "if_in": has_unclosed_quote(concat(lit('"'), line)),
    }
    # A transition is a line that may change the quote state, or a block start, which preserves it.
    state_changes = (
        lines.filter(line.contains('"'))
        .withColumns(end_states)
        .filter("if_out OR NOT if_in")
    )
    block_starts = blocks.selectExpr(
        "*", "first - 1 AS record", "false AS if_out", "true AS if_in"
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("record")
    transitions = union_all(
        [state_changes.withColumn("first", col("record")), block_starts]
    ).withColumns(
        {
            "if_out": _ends_inside_quotes(block_window, 0),
            "if_in": _ends_inside_quotes(block_window, 1),
        }
    )

    block_summaries = transitions.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(state, "record").alias(state) for state in end_states),
        *(count_if(~col(state)).alias(f"closed_{state}") for state in end_states),
    )
    preceding_blocks = _preceding_rows(Window.partitionBy("file").orderBy("block"))
    closed_count = F.sum(expr("if(starts_in, closed_if_in, closed_if_out)")).over(
        preceding_blocks
    )
    boundaries = block_summaries.withColumn(
        "starts_in", _ends_inside_quotes(preceding_blocks, 0)
    )
    boundaries = boundaries.select(
        *_BLOCK_KEYS, "starts_in", zeroifnull(closed_count).alias("closed")
    )

    in_quotes = expr("if(starts_in, if_in, if_out)")
    range_end = coalesce(
        lead("record").over(block_window) - 1, F.max("last").over(block_window)
    )
    # Safe to broadcast: one boundary row per input split is smaller than the scan's own task list.
    line_ranges = transitions.join(broadcast(boundaries), _BLOCK_KEYS).select(
        "first",
        when(in_quotes, range_end).otherwise(col("record")).alias("last"),
        (
            col("closed") + count_if(~in_quotes).over(_preceding_rows(block_window))
        ).alias("number"),
        (in_quotes | lag(in_quotes).over(block_window)).alias("is_long"),
    )
    line_ranges = line_ranges.filter("is_long AND first <= last")
    return line_ranges.select(
        explode(sequence("first", "last")).alias("record"), "number"
    )


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    text_df = spark.read.text(list(map(files.literal, paths)), lineSep="\n")
    is_split = expr("_metadata.file_block_length < _metadata.file_size AS split")
    lines = text_df.select(
        files.scan_position().alias("at"), is_split, col("value").alias("line")
    )
    return lines.select("at.*", "split", "line")


def _header_candidate() -> Column:
    return when((col("block") == 0) & ~col("line").isin(_EMPTY_LINES), col("record"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _ends_inside_quotes(window: WindowSpec, initial_state: int) -> Column:
    """Return whether the transitions in ``window`` end inside a quoted field.

    Start from the last explicitly set state, or ``initial_state``, and apply any later toggles.
    """
    toggle_count = count_if(col("if_out") & ~col("if_in"))
    running_toggles = toggle_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reset_offset = when(
        col("if_out") == col("if_in"), col("if_out").cast("int") + running_toggles
    )
    parity_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(window), lit(initial_state)
    )
    return (parity_offset + toggle_count.over(window)) % 2 == 1
