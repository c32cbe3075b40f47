"""Running array code over a text column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.llm.corpus import clean_text
from starhouse.llm.ragged import RaggedArray

CHUNK_BYTES = 2 << 20
# A task passes its partial counts on when they take this much room.
_MAX_HELD_BYTES = 24 << 20

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``chunk_bytes``, or of one text that is longer."""
    texts = texts.cast(pa.string())
    bounds = RaggedArray.of_bytes(texts).offsets
    first = 0
    while first < len(texts):
        end = max(
            first + 1, np.searchsorted(bounds, bounds[first] + chunk_bytes, "right") - 1
        )
        yield texts[first:end]
        first = end


def map_texts(
    text: Column | str, kernel: Kernel, returns: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """A struct with the fields of ``returns``, for which ``kernel`` gives one array each."""
    struct = StructType.fromDDL(returns)
    schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.record_batch(list(kernel(chunk)), schema).to_struct_array()

    # Without the mark, the optimizer would run the kernel once more for a filter on its result.
    return arrow_udf(run, struct).asNondeterministic()(clean_text(text))


def count_terms(
    docs: DataFrame, terms_of: Callable[[pa.Array], pa.Array], kind: str
) -> DataFrame:
    """The exact ``count`` of each ``term`` that ``terms_of`` finds in the texts.

    Tasks add up their own terms first, so the commonest term costs a few rows per task.
    """

    def merged(parts: list[pa.Table]) -> pa.Table:
        by_term = pa.concat_tables(parts).group_by("term", use_threads=False)
        sums = by_term.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        parts.clear()
        # Workers are reused, and NumPy cannot use the memory that Arrow keeps for later.
        pa.default_memory_pool().release_unused()
        return sums

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                counts = terms_of(chunk).value_counts().flatten()
                held.append(pa.table(counts, names=["term", "count"]))
                if sum(part.nbytes for part in held) > _MAX_HELD_BYTES:
                    held = [merged(held)]
                    if held[0].nbytes > _MAX_HELD_BYTES * 3 // 4:
                        yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    texts = docs.select(clean_text("text").alias("text"))
    partial = texts.mapInArrow(tally, f"term {kind}, count bigint")
    return partial.groupBy("term").agg(F.sum("count").alias("count"))


class MemoizedFunction:
    """Applies ``compute`` to distinct keys only, and remembers results up to ``max_bytes``.

    Words follow a power law, so the keys met first are most of those to come.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        known = sum(map(len, self._keys))
        coded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        values = pa.concat_arrays(
            [*self._values, self._compute(coded.dictionary[known:])]
        )
        if coded.dictionary.nbytes + values.nbytes <= self._max_bytes:
            self._keys, self._values = [coded.dictionary], [values]
        return values.take(coded.indices[known:])
