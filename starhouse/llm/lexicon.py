"""Score texts by summing per-term values.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent terms are
broadcast, since they make up most of any text and would be hot keys in a join. The rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)

from starhouse.concurrency import run_concurrently
from starhouse.llm.batches import map_texts
from starhouse.llm.ragged import RaggedArray, to_list_array
from starhouse.llm.words import lookup_indices
from starhouse.operators.skew import lookup_join
from starhouse.scratch import materialize

# Limits memory use: there can be one term per input byte, each taking about 30 bytes during lookup.
_CHUNK_BYTES = 768 << 10
_PARTIAL_SUMS_SCHEMA = (
    "struct<n_terms bigint, n_common bigint, total double, others array<{}>>"
)


class TermTotals(NamedTuple):
    """Per-text aggregates: term count, count of terms with a value, and the sum of those values."""

    n_terms: Column
    n_valued: Column
    total: Column


class Lexicon(NamedTuple):
    """Defines how a model extracts and scores terms.

    ``common`` is a bounded lookup table of ``term`` and ``value``. ``values_of`` builds the same
    table for a column of other terms, and ``report`` maps a text's totals to named output columns.
    """

    terms_of: Callable[[pa.Array], pa.ListArray]
    common: DataFrame
    values_of: Callable[[DataFrame], DataFrame]
    report: Callable[[TermTotals], list[Column]]


def get_most_frequent(term_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``. Ties are all kept or all dropped."""
    histogram = term_counts.groupBy("count").agg(F.count("*").alias("terms"))
    cumulative_terms = 0
    for count, n_terms in histogram.orderBy(desc("count")).limit(limit + 1).collect():
        cumulative_terms += n_terms
        if cumulative_terms > limit:
            return term_counts.where(col("count") > count)
    return term_counts


def score_texts(docs: DataFrame, *lexicons: Lexicon) -> DataFrame:
    """Return each row's ``doc_id`` and every lexicon's output columns, in one pass over the texts.

    Null text is treated as empty, and long text is not truncated. Null ids and duplicate rows are
    scored normally, extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    names = [f"lexicon{index}" for index in range(len(lexicons))]
    broadcasts = run_concurrently(
        spark,
        *(partial(_broadcast_common_terms, lexicon.common) for lexicon in lexicons),
    )
    lookups = [
        (lexicon.terms_of, broadcast)
        for lexicon, broadcast in zip(lexicons, broadcasts)
    ]
    term_types = [dict(lexicon.common.dtypes)["term"] for lexicon in lexicons]
    partial_sums = map_texts(
        "text",
        lambda texts: [
            _sum_common_terms(tokenize(texts), *broadcast.value)
            for tokenize, broadcast in lookups
        ],
        ", ".join(
            f"{name} {_PARTIAL_SUMS_SCHEMA.format(dtype)}"
            for name, dtype in zip(names, term_types)
        ),
        _CHUNK_BYTES,
    )
    rows = docs.select("doc_id", partial_sums.alias("sums"))
    rows = rows.select(monotonically_increasing_id().alias("row"), "doc_id", "sums.*")
    scored = rows = materialize(rows, "scored")

    columns = []
    rare_term_jobs = (
        partial(_sum_rare_terms, rows, *args) for args in zip(names, lexicons)
    )
    for name, lexicon, rare_sums in zip(
        names, lexicons, run_concurrently(spark, *rare_term_jobs)
    ):
        scored = scored.join(rare_sums, "row", "left")
        common_sums = col(name)
        n_valued = common_sums["n_common"] + zeroifnull(f"{name}_valued")
        total = common_sums["total"] + zeroifnull(f"{name}_total")
        columns += lexicon.report(TermTotals(common_sums["n_terms"], n_valued, total))
    return scored.select("doc_id", *columns)


def _broadcast_common_terms(common: DataFrame) -> Broadcast:
    table = common.toArrow()
    terms = table["term"].combine_chunks()
    # A pandas Index reuses its hash table across batches, but would box every string as an object.
    terms = (
        pd.Index(terms.to_numpy())
        if pa.types.is_integer(terms.type)
        else terms.cast("string")
    )
    values = table["value"].to_numpy()
    return common.sparkSession.sparkContext.broadcast((terms, np.pad(values, (0, 1))))


def _sum_common_terms(
    terms_by_text: pa.ListArray, common: pd.Index | pa.Array, values: np.ndarray
) -> pa.StructArray:
    """Return each text's partial sums over the ``common`` terms and a list of its unmatched terms."""
    terms = terms_by_text.flatten()
    offsets = terms_by_text.offsets.to_numpy().astype(np.int64)
    if isinstance(common, pd.Index):
        indices = common.get_indexer(terms.to_numpy())
    else:
        indices = lookup_indices(terms, common)
    unmatched = np.flatnonzero(indices < 0)
    unmatched_offsets = np.searchsorted(unmatched, offsets)
    sums = {
        "n_terms": np.diff(offsets),
        "n_common": np.diff(offsets - unmatched_offsets),
        "total": RaggedArray(values[indices], offsets).sums(np.float64),
        "others": to_list_array(terms.take(unmatched), unmatched_offsets),
    }
    return pa.record_batch(sums).to_struct_array()


def _sum_rare_terms(rows: DataFrame, name: str, lexicon: Lexicon) -> DataFrame:
    terms = rows.select("row", explode(f"{name}.others").alias("term"))
    return (
        lookup_join(terms, lexicon.values_of(terms.select("term")), ["term"])
        .groupBy("row")
        .agg(
            F.count("*").alias(f"{name}_valued"), F.sum("value").alias(f"{name}_total")
        )
    )
