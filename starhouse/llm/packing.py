"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram,
whose size depends on the sequence length rather than the corpus size. The plan is equivalent to
packing the whole corpus at once; Spark then ranks the pieces of each length and assigns them slots.
The method is from Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starhouse.llm.batches import map_texts
from starhouse.llm.ragged import RaggedArray, to_list_array, lengths_to_offsets, ranges
from starhouse.llm.tokens import CONTEXT_TOKENS, Encoder
from starhouse.operators.ranking import add_row_number
from starhouse.scratch import materialize
from starhouse.sources.parquet import create_small_df

END_OF_DOCUMENT = 0

_PIECES_SCHEMA = (
    "pieces array<struct<piece int, start bigint, length bigint, token_ids binary>>"
)
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint,"
    " first_sequence bigint, per_sequence bigint, first_offset bigint"
)


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences; ``pieces`` maps each piece length to its count."""

    pieces: dict[int, int]
    repeats: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, ``token_ids`` as
    little-endian uint32 values, and their checksum ``ids_crc32``. Null or empty text yields one
    piece containing only ``end_id``. Rows with null or duplicate IDs are processed normally, extra
    columns are ignored, and empty input returns no rows.
    """
    encode = Encoder(docs.sparkSession, tokenizer_path)
    split_col = map_texts(
        "text",
        lambda texts: [_split_tokens(encode(texts), capacity, end_id)],
        _PIECES_SCHEMA,
    )
    pieces_df = docs.select("doc_id", split_col.alias("cut")).select(
        "doc_id", inline("cut.pieces")
    )
    return pieces_df.withColumn("ids_crc32", crc32("token_ids"))


def pack_pieces(pieces_df: DataFrame, capacity: int = CONTEXT_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    Pieces of equal length are assigned in ``doc_id``, ``piece`` order; duplicate rows each get a
    slot. Only lengths and IDs are sorted; other columns pass through a single shuffle. Existing
    columns with an output column's name are overwritten. Empty input returns no rows.
    """
    # The materialized row ID uniquely identifies each row, even among many exact duplicates.
    rows_df = pieces_df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("no")
    )
    rows_df = materialize(rows_df, "pieces")
    positions_df = _assign_positions(
        rows_df.select("no", "row.doc_id", "row.piece", "row.length"), capacity
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return rows_df.join(positions_df, "no").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its pieces' start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias("pieces")
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingLayout]:
    """Yield packing layouts for a length histogram, repeating each while enough pieces remain."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        selected = _fill_greedily(remaining, capacity)
        while replacement := _find_replacement_pair(
            selected, remaining - selected, capacity
        ):
            selected[np.flatnonzero(selected)[0]] -= 1
            np.add.at(selected, replacement, 1)
        lengths = np.flatnonzero(selected)[::-1]
        repeats = int((remaining[lengths] // selected[lengths]).min())
        remaining -= repeats * selected
        yield PackingLayout(
            dict(zip(lengths.tolist(), selected[lengths].tolist())), repeats
        )


def _fill_greedily(remaining: np.ndarray, free_space: int) -> np.ndarray:
    """Fill one sequence by always taking the longest piece that fits; return counts by length."""
    selected = np.zeros_like(remaining)
    max_length = free_space
    while len(candidates := np.flatnonzero(remaining[: max_length + 1])):
        length = candidates[-1]
        selected[length] = min(remaining[length], free_space // length)
        free_space -= selected[length] * length
        max_length = min(free_space, length - 1)
    return selected


def _find_replacement_pair(
    selected: np.ndarray, unpacked: np.ndarray, capacity: int
) -> list[int]:
    """Return the two unpacked lengths that best replace the shortest selected piece.

    Returns an empty list if no pair reduces the free space. A sequence's only piece is never
    replaced: it is the longest remaining, and would just need its own sequence later.
    """
    selected_lengths = np.flatnonzero(selected)
    free_space = (
        capacity - selected_lengths @ selected[selected_lengths] + selected_lengths[0]
    )
    # Two copies of a length are enough to pair it with itself.
    lengths = np.repeat(np.arange(free_space), np.minimum(unpacked[:free_space], 2))
    pair_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    totals = np.where(
        pair_indices > np.arange(len(lengths)), lengths + lengths[pair_indices], 0
    )
    if selected.sum() == 1 or totals.max(initial=0) <= selected_lengths[0]:
        return []
    # Break ties with the most balanced pair, which saves short pieces for later gaps.
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return [lengths[best_idx], lengths[pair_indices[best_idx]]]


def _assign_positions(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each piece, keyed by its row ID ``no``."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces lack a length from 1 to {capacity}")

    # Each layout exhausts or at least halves the remaining pieces of some length, so ``capacity``
    # bounds the size of the slots table.
    slots_df = create_small_df(
        pieces_df.sparkSession, _SLOTS_SCHEMA, _slots(best_two_fit(histogram, capacity))
    )
    return (
        add_row_number(pieces_df, ["doc_id", "piece", "no"], "rank", group=["length"])
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "no",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _slots(layouts: Iterable[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and length, mapping a range of piece ranks to sequence positions."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for piece_counts, repeats in layouts:
        offset = 0
        for length, count in piece_counts.items():
            first_rank = assigned_counts[length] + 1
            yield length, first_rank, first_rank + count * repeats, first_sequence, count, offset
            assigned_counts[length] += count * repeats
            offset += count * length
        first_sequence += repeats


def _split_tokens(tokens: RaggedArray, capacity: int, end_id: int) -> pa.ListArray:
    token_ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype("<u4")
    doc_lengths = tokens.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * capacity, capacity
    )
    byte_offsets = lengths_to_offsets(lengths * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    pieces = {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
    return to_list_array(
        pa.record_batch(pieces).to_struct_array(), lengths_to_offsets(piece_counts)
    )
