"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

The search shuffles only fingerprints. They are deduplicated first, so a text with millions of
copies is a single node in the similarity graph.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from starhouse.llm.batches import map_texts
from starhouse.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from starhouse.llm.ragged import RaggedArray, to_list_array, lengths_to_offsets
from starhouse.llm.words import split_words
from starhouse.operators.components import connected_components
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.skew import shuffle_lookup_join
from starhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    lowercased word n-grams, including duplicates. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(text, kernel, "bits bigint")["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.

    Null and empty texts have fingerprint zero. Duplicate rows are preserved, extra columns are
    ignored, and empty input returns no rows.
    """
    hashed = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = materialize(_labelled(hashed, col("doc_id"), max_distance), "nodes")
    min_ids = nodes.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = shuffle_lookup_join(nodes, min_ids, ["label"]).select(
        "fingerprint", "component_id"
    )
    grouped = shuffle_lookup_join(hashed, groups, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``.

    Null ids sort last, ties are broken by content hash, and identical rows are deduplicated. Null
    and empty texts form one group. All columns are preserved regardless of their names, and empty
    input returns no rows.
    """
    key_cols = {"id_hash": xxhash64("doc.doc_id"), "text_hash": xxhash64("doc.text")}
    keyed = docs.select(struct("*").alias("doc")).withColumns(key_cols)
    fingerprint_col = fingerprint("doc.text", shingle_words).alias("fingerprint")
    hashed = materialize(
        keyed.select("doc.doc_id", *key_cols, fingerprint_col), "fingerprints"
    )

    priority = struct(isnull("doc_id").alias("unnamed"), "doc_id", *key_cols)
    nodes = _labelled(hashed, priority, max_distance)
    keys_to_keep = (
        nodes.groupBy("label").agg(F.min("first").alias("first")).select("first.*")
    )
    keys_to_keep = materialize(keys_to_keep.select(*key_cols), "keepers")

    # Drop duplicate rows before the only shuffle of the texts; the join reuses that shuffle.
    tiebreaker = xxhash64(col("doc").dropFields("text").cast("string"))
    deduplicated = top_k_per_group(keyed, list(key_cols), [tiebreaker], 1)
    return deduplicated.join(
        keys_to_keep.hint("merge"), list(key_cols), "left_semi"
    ).select("doc.*")


def _labelled(hashed: DataFrame, priority: Column, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's component ``label`` and minimum priority (``first``)."""
    nodes = hashed.groupBy("fingerprint").agg(F.min(priority).alias("first"))
    nodes = materialize(nodes, "distinct")
    labels = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    labels = labels.toDF("fingerprint", "label").hint("merge")
    labelled = nodes.join(labels, "fingerprint", "left")
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes = _hash_shingles(texts, shingle_words)
    hash_bytes = np.ascontiguousarray(hashes.values.view(np.uint8).reshape(-1, 8).T)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = RaggedArray(
            (hash_bytes[bit // 8] >> (bit % 8)) & 1, hashes.offsets
        ).sums(np.int32)
        fingerprints |= (votes > hashes.lengths // 2).astype(np.int64) << bit
    return [fingerprints]


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    words = split_words(texts)
    joined_words = pc.binary_join(
        to_list_array(words.values, words.offsets[[0, -1]]), " "
    )
    buffer = RaggedArray.of_bytes(joined_words).values.tobytes()
    starts = lengths_to_offsets(words.ends - words.starts + 1)

    first_words, lengths = words.windows(shingle_words)
    bounds = zip(
        starts[first_words.values].data, (starts[first_words.values + lengths] - 1).data
    )
    shingles = (buffer[start:end] for start, end in bounds)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return RaggedArray(np.fromiter(hashes, "<u8", len(lengths)), first_words.offsets)
