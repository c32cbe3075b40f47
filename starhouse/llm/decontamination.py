"""Detect benchmark contamination in training documents by n-gram overlap.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it
for every benchmark n-gram. The search needs no shuffle, so a passage shared by millions of
documents does not become a hot key. The benchmark is broadcast in size-bounded blocks, and each
block takes one pass over the documents. Blocks after the first materialize only their hits, which
are joined back to the documents in a single join.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from starhouse.llm.batches import CHUNK_BYTES, map_texts
from starhouse.llm.corpus import clean_text
from starhouse.llm.fm_index import FmIndex
from starhouse.llm.ragged import (
    RaggedArray,
    to_list_array,
    offsets_to_row_indices,
    ranges,
)
from starhouse.llm.words import NON_ALPHANUMERIC, WordBatch, lookup_indices, split_words
from starhouse.operators.ranking import add_running_total
from starhouse.operators.reshape import union_all
from starhouse.operators.skew import lookup_join
from starhouse.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 16 << 20

_FINDINGS_SCHEMA = (
    "n_words bigint, items array<string>,"
    " spans array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
_BOUNDARY, _FIRST_WORD = 1, 2


class _BenchmarkNgrams(NamedTuple):
    """The n-grams of a benchmark block, as slices of ``words`` (indices into ``vocabulary``)."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each input row as the struct ``doc``, along with its benchmark overlap.

    An n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item.
    ``n_hit`` counts how many of the ``n_words`` are covered by a matching n-gram. ``spans`` are the
    merged ranges of those words, as word and code point offsets. ``items`` are the distinct ids of
    the matched items, as sorted strings. A row is ``contaminated`` if it has hits and they cover at
    least ``min_hit_percent`` of its words.

    An item without words matches nothing. An item with a null id produces hits but is not listed,
    and duplicate ids are listed once. A null or empty document has no words and is clean, as are
    all documents if the benchmark is empty. Duplicate rows are evaluated independently, and empty
    input produces empty output.
    """
    df = docs.select(struct("*").alias("doc"))
    search_cols = (
        _build_search_column(
            docs.sparkSession, _extract_ngrams(block, window_words), shard_bytes
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    first_search_col = next(search_cols)
    # Search each remaining block in a separate pass, so a task holds only one block in memory.
    if hits := [
        materialize(_find_hits(df, search_col), "hits") for search_col in search_cols
    ]:
        findings = col("found")
        extra_hits = col("more")
        df = _join_hits(df, union_all(hits)).withColumn("found", first_search_col)
        merged = when(extra_hits.isNull(), findings).otherwise(
            _merge_findings(findings, extra_hits)
        )
        df = df.select("doc", merged.alias("found"))
    else:
        df = df.withColumn("found", first_search_col)

    span_lengths = transform(
        "found.spans", lambda span: span["end_word"] - span["first_word"]
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return df.select(
        "doc",
        "found.n_words",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_hit"
        ),
        "found.spans",
        sort_array(array_distinct(array_compact("found.items"))).alias("items"),
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    )


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Return the uncontaminated documents from a ``find_contamination`` result, unchanged."""
    return findings.filter(~col("contaminated")).select("doc.*")


def remove_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Return all documents from a ``find_contamination`` result, with matched spans removed."""
    text = col("doc.text")
    starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    ends = array_append(col("spans.start"), length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    decontaminated_text = when(text.isNotNull(), concat_ws("", clean_segments))
    return findings.select(
        col("doc").withField("text", decontaminated_text).alias("doc")
    ).select("doc.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items as one or more Arrow tables, each at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), clean_text("text").alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    blocks_df = add_running_total(
        items, item_bytes, [xxhash64("item_id", "text")], "end"
    )
    block_col = floor((col("end") - 1) / block_bytes).alias("block")
    blocks_df = materialize(blocks_df.select("item_id", "text", block_col), "benchmark")
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(col("block") == block_id).toArrow()


def _extract_ngrams(block: pa.Table, window_words: int) -> _BenchmarkNgrams:
    words = split_words(
        block["text"].cast(pa.string()).combine_chunks(), NON_ALPHANUMERIC
    )
    encoded = words.values.dictionary_encode()
    starts, lengths = words.windows(window_words)
    int_arrays = (
        encoded.indices.to_numpy(),
        starts.values,
        lengths,
        offsets_to_row_indices(starts.offsets),
    )
    item_ids = block["item_id"].cast(pa.string()).combine_chunks()
    return _BenchmarkNgrams(
        encoded.dictionary, *(array.astype(np.int32) for array in int_arrays), item_ids
    )


def _build_search_column(
    spark: SparkSession, ngrams: _BenchmarkNgrams, shard_bytes: int
) -> Column:
    broadcast_ngrams = spark.sparkContext.broadcast(tuple(ngrams))

    def kernel(shard: pa.Array) -> list:
        return _search_shard(
            split_words(shard, NON_ALPHANUMERIC),
            _BenchmarkNgrams(*broadcast_ngrams.value),
        )

    return map_texts("doc.text", kernel, _FINDINGS_SCHEMA, shard_bytes)


def _text_digest() -> Column:
    return sha2(clean_text("doc.text"), 256).alias("digest")


def _find_hits(df: DataFrame, search_col: Column) -> DataFrame:
    """Return ``items`` and ``spans`` for each distinct text with a match, keyed by ``digest``."""
    matched_df = df.select(_text_digest(), search_col.alias("found")).filter(
        size("found.spans") > 0
    )
    return matched_df.select("digest", "found.items", "found.spans").distinct()


def _join_hits(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join the combined hits of all blocks as ``more``, which is null if there are none."""
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in ("items", "spans"))
    hits_by_digest = materialize(
        hits.groupBy("digest").agg(struct(*agg_exprs).alias("more")), "hits"
    )
    # Include the id hash so that duplicates of the same text get different salts.
    keyed_df = df.select("doc", _text_digest(), xxhash64("doc.doc_id").alias("id_hash"))
    return lookup_join(keyed_df, hits_by_digest, ["digest"], "left")


def _search_shard(words: WordBatch, ngrams: _BenchmarkNgrams) -> list:
    encoded = words.values.dictionary_encode()
    # No n-gram contains the boundary symbol, so a match cannot span two documents.
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
    )
    index = FmIndex(symbols)

    vocab_indices = lookup_indices(ngrams.vocabulary, encoded.dictionary)
    query_symbols = np.where(vocab_indices < 0, -1, vocab_indices + _FIRST_WORD)[
        ngrams.words
    ]
    first_rows, counts = index.search(query_symbols, ngrams.starts, ngrams.lengths)

    # Items may share an n-gram. Identical n-grams map to the same FM-index rows, so deduplicate
    # them into a single *match* and locate it once.
    hit_ngrams = np.flatnonzero(counts)
    dedup_keys = (first_rows[hit_ngrams] << 32) | ngrams.lengths[hit_ngrams]
    _, unique_indices, match_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    matches = hit_ngrams[unique_indices]
    positions = index.locate(ranges(first_rows[matches], counts[matches]))
    match_starts = positions - np.searchsorted(
        np.flatnonzero(symbols == _BOUNDARY), positions
    )
    occurrence_match_ids = np.repeat(np.arange(len(matches)), counts[matches])

    n_texts = len(words.counts)
    items_by_match = _distinct_by_row(match_ids, ngrams.items[hit_ngrams], len(matches))
    matches_by_text = _distinct_by_row(
        words.text_of(match_starts), occurrence_match_ids, n_texts
    )
    items = items_by_match.take(matches_by_text.values)
    items = _distinct_by_row(
        offsets_to_row_indices(items.offsets[matches_by_text.offsets]),
        items.values,
        n_texts,
    )
    return [
        words.counts,
        to_list_array(ngrams.item_ids.take(items.values), items.offsets),
        _merge_spans(
            words, match_starts, ngrams.lengths[matches][occurrence_match_ids]
        ),
    ]


def _distinct_by_row(
    row_ids: np.ndarray, values: np.ndarray, n_rows: int
) -> RaggedArray:
    packed_pairs = np.unique((row_ids.astype(np.int64) << 32) | values)
    return RaggedArray(
        packed_pairs & 0xFFFFFFFF,
        np.searchsorted(packed_pairs >> 32, np.arange(n_rows + 1)),
    )


def _merge_spans(
    words: WordBatch, match_starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    n_bins = len(words.values) + 1
    start_counts = np.bincount(match_starts, minlength=n_bins)
    is_hit = (
        np.cumsum(start_counts - np.bincount(match_starts + lengths, minlength=n_bins))
        > 0
    )
    is_continuation = is_hit & np.roll(is_hit, 1)
    is_continuation[words.offsets] = False
    starts = np.flatnonzero(is_hit & ~is_continuation)
    ends = np.flatnonzero(is_hit[:-1] & ~is_continuation[1:]) + 1
    text_offsets = words.offsets[words.text_of(starts)]
    columns = [
        starts - text_offsets,
        ends - text_offsets,
        *words.character_spans(starts, ends),
    ]
    spans = pa.StructArray.from_arrays(
        columns, ["first_word", "end_word", "start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, words.offsets))


def _merge_findings(left: Column, right: Column) -> Column:
    """Merge the items and spans of other benchmark blocks into the findings of one block."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended = last_span.withField(
            "end_word", greatest(last_span["end_word"], span["end_word"])
        )
        extended = extended.withField("end", greatest(last_span["end"], span["end"]))
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        is_contiguous = span["first_word"] <= last_span["end_word"]
        return when(is_contiguous, merged_spans).otherwise(array_append(acc, span))

    spans = sort_array(concat(left["spans"], right["spans"]))
    return struct(
        left["n_words"].alias("n_words"),
        array_union(left["items"], right["items"]).alias("items"),
        aggregate(spans, F.slice(left["spans"], 1, 0), merge_span).alias("spans"),
    )
