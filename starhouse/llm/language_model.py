"""A byte-level context-mixing language model, trained on a whole corpus.

Each text is normalized to lowercase words separated by single spaces, plus an end-of-text marker.
The model stores the count of every byte window in the corpus. That table grows with the corpus and
is never collected: it is partitioned into *shards* by the last three bytes of context, so each shard
has complete counts for its long contexts. Counts for shorter contexts are broadcast. Windows with
the same three-byte partition key differ only in the other three bytes, so both the rows per key and
the broadcast are bounded by the alphabet size, at a few million rows for valid UTF-8.

Each shard learns the mixing weights and the calibration map online, and the results are averaged.
Parameters are frozen during scoring, so a score depends only on its text and not on row order, and
each distinct window is scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, shiftright

from starhouse.llm.batches import count_terms
from starhouse.llm.lexicon import Lexicon, TermTotals, get_most_frequent, score_texts
from starhouse.llm.mixer import (
    ORDERS,
    BitCounts,
    Mixer,
    context_key,
    initial_parameters,
)
from starhouse.llm.ragged import RaggedArray, to_list_array, lengths_to_offsets
from starhouse.llm.words import lookup_indices, split_words
from starhouse.scratch import materialize, materialize_counted

SHARD_WINDOWS = 60_000
# Each broadcast window takes 12 bytes.
BROADCAST_WINDOWS = 1_000_000

_SHARD_KEY_BYTES = 3
# Normalized text has no whitespace except spaces, so tab and newline are safe as markers.
_BEFORE_TEXT, _END_OF_TEXT = "\t", "\n"

_ShardFunction = Callable[[Mixer, np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Window counts, broadcast short-context counts, and the learned weights and calibration map."""

    windows: DataFrame
    n_windows: int
    shard_windows: int
    short_contexts: Broadcast
    parameters: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, shard_windows: int = SHARD_WINDOWS
    ) -> LanguageModel:
        """Train on all rows, including duplicates. With empty input, every byte costs eight bits."""
        windows = count_terms(
            docs, lambda texts: pa.array(extract_byte_windows(texts).values), "bigint"
        )
        windows, n_windows = materialize_counted(windows, "windows")
        model_args = (
            windows,
            n_windows,
            shard_windows,
            _broadcast_short_contexts(windows),
        )
        model = cls(*model_args, initial_parameters())
        return replace(model, parameters=model._learned()) if n_windows else model

    def score(
        self, docs: DataFrame, broadcast_windows: int = BROADCAST_WINDOWS
    ) -> DataFrame:
        """Return ``doc_id``, ``log10_probability`` and ``bits_per_byte`` for each row.

        The end-of-text marker counts as a byte, and is the only byte of a null or empty text. Null
        ids and duplicate rows are scored normally, extra columns are ignored, and empty input
        returns no rows.
        """
        return score_texts(docs, self.lexicon(broadcast_windows))

    def lexicon(self, broadcast_windows: int = BROADCAST_WINDOWS) -> Lexicon:
        """Build a lexicon that computes the ``score`` columns in the same pass as other models."""

        def score_terms(terms: DataFrame) -> DataFrame:
            queries, n_queries = materialize_counted(terms.distinct(), "asked")
            return materialize(self._costs(queries, n_queries), "costs")

        common = get_most_frequent(self.windows, broadcast_windows)
        costs = self._costs(common, min(broadcast_windows, self.n_windows))
        return Lexicon(
            lambda texts: to_list_array(*extract_byte_windows(texts)),
            costs,
            score_terms,
            _report,
        )

    def _learned(self) -> np.ndarray:
        df = self.windows.withColumn("asked", lit(True))
        shard_parameters = self._in_shards(
            df, self.n_windows, _train_shard, "place bigint, value float"
        )
        means = (
            shard_parameters.groupBy("place").agg(avg("value").alias("value")).toArrow()
        )
        return means.sort_by("place")["value"].to_numpy()

    def _costs(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Return the cost in bits, as ``value``, of each of the distinct windows in ``term``."""
        df = self.windows.withColumn("asked", lit(False))
        df = df.union(queries.select("term", lit(0), lit(True)))
        return self._in_shards(
            df, self.n_windows + n_queries, _score_shard, "term bigint, value float"
        )

    def _in_shards(
        self, df: DataFrame, n_rows: int, shard_fn: _ShardFunction, schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` per shard to windows flagged ``asked``, with a mixer for their contexts."""
        short_contexts = self.short_contexts
        parameters = self.parameters

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard_batches := list(batches):
                shard = pa.Table.from_batches(shard_batches).sort_by("term")
                windows, counts, is_query = (
                    column.to_numpy() for column in shard.columns
                )
                bit_counts = _build_bit_counts(
                    windows[is_query], windows, counts, short_contexts.value
                )
                yield pa.record_batch(
                    shard_fn(
                        Mixer(bit_counts, parameters),
                        windows[is_query],
                        counts[is_query],
                    )
                )

        n_shards = max(math.ceil(n_rows / self.shard_windows), 1)
        partition_key = shiftright(context_key(col("term"), _SHARD_KEY_BYTES), 8)
        return df.repartition(n_shards, partition_key).mapInArrow(process_shard, schema)


def extract_byte_windows(texts: pa.Array) -> RaggedArray:
    """Return each text's packed windows, one per byte that the model predicts."""
    words = split_words(texts)
    normalized = pc.binary_join(to_list_array(words.values, words.offsets), " ")
    padded = pc.binary_join_element_wise(7 * _BEFORE_TEXT, normalized, _END_OF_TEXT, "")
    data, offsets = RaggedArray.of_bytes(padded)
    sliding_view = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    windows = sliding_view[data[7:] != ord(_BEFORE_TEXT)].byteswap(inplace=True)
    windows &= (1 << 8 * ORDERS) - 1
    return RaggedArray(windows, lengths_to_offsets(np.diff(offsets) - 7))


def _broadcast_short_contexts(windows: DataFrame) -> Broadcast:
    """Broadcast the counts of windows truncated to the longest context that spans shards."""
    suffix = (col("term") % (1 << 8 * _SHARD_KEY_BYTES)).alias("term")
    suffix_counts = windows.groupBy(suffix).agg(F.sum("count")).toArrow()
    columns = tuple(column.to_numpy() for column in suffix_counts.columns)
    return windows.sparkSession.sparkContext.broadcast(columns)


def _build_bit_counts(
    queries: np.ndarray,
    windows: np.ndarray,
    counts: np.ndarray,
    short_contexts: tuple[np.ndarray, np.ndarray],
) -> BitCounts:
    """Build bit counts for only the contexts that occur in the query windows."""
    keys, occurrences = [], []
    for order in range(ORDERS):
        terms, term_counts = (
            short_contexts if order < _SHARD_KEY_BYTES else (windows, counts)
        )
        term_keys = context_key(terms, order)
        query_keys = context_key(queries, order)
        is_needed = (
            lookup_indices(pa.array(term_keys >> 8), pa.array(query_keys >> 8)) >= 0
        )
        keys.append(term_keys[is_needed])
        occurrences.append(term_counts[is_needed])
    return BitCounts(np.concatenate(keys), np.concatenate(occurrences))


def _train_shard(
    mixer: Mixer, windows: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Train on windows in random order, repeating frequent ones to avoid one large gradient step."""
    sample_weights = counts / counts.mean()
    repeats = np.ceil(sample_weights).astype(np.int64)
    indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(windows)), repeats)
    )
    mixer.learn(windows[indices], (sample_weights / repeats)[indices])
    return {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}


def _score_shard(
    mixer: Mixer, windows: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    return {"term": windows, "value": mixer.costs(windows)}


def _report(bits: TermTotals) -> list[Column]:
    return [
        (-bits.total * math.log10(2)).alias("log10_probability"),
        (bits.total / bits.n_terms).alias("bits_per_byte"),
    ]
