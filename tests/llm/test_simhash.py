"""Tests for SimHash fingerprints and near-duplicate search against a brute-force reference."""

import random

import pytest

from starhouse.llm import hamming, simhash
from starhouse.llm.hamming import find_spanning_edges
from starhouse.sources.parquet import create_small_df
from tests import frames
from tests.compare import get_physical_plan, rows_of
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def clustered_fingerprints():
    """Generate clusters by random bit flips, plus a skewed group sharing the same low 32 bits."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [
        rng.getrandbits(32) << 32 & rng.getrandbits(64) | 7 for _ in range(60)
    ]
    fingerprints += [rng.getrandbits(9) << 55 | 7 for _ in range(12)]
    return {value - 2**63 for value in fingerprints}


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 99), (1, 1), (3, 999), (3, 8), (4, 30)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, cell_size
):
    fingerprints = clustered_fingerprints()
    df = create_small_df(spark, "fingerprint bigint", zip(fingerprints))
    component_ids = {value: value for value in fingerprints}
    for src, dst in rows_of(find_spanning_edges(df, max_distance, cell_size)):
        min_id, max_id = sorted([component_ids[src], component_ids[dst]])
        component_ids = {
            value: min_id if current_id == max_id else current_id
            for value, current_id in component_ids.items()
        }
    assert component_ids == plain.connected_components(fingerprints, max_distance)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    assert find_spanning_edges(spark.range(512), max_distance=3).count() < 5 * 512


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprint_matches_reference_for_custom_shingle_sizes(spark, shingle_words):
    actual = documents(spark, EDGE_CASE_TEXTS).select(
        simhash.fingerprint("text", shingle_words)
    )
    expected = [plain.simhash(text, shingle_words) for text in EDGE_CASE_TEXTS]
    assert [fingerprint % 2**64 for (fingerprint,) in rows_of(actual)] == expected


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT cast(x'61ff20' AS string) AS text")
    [(fingerprint,)] = rows_of(invalid_df.select(simhash.fingerprint("text")))
    assert fingerprint % 2**64 == plain.simhash("a\N{REPLACEMENT CHARACTER}")


def test_deduplication_does_not_broadcast_variants_or_representatives(
    spark, monkeypatch
):
    search_dfs = frames.spy(monkeypatch, hamming, "_cells")
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, ["a b c", "A b c", "d e f"])
    )
    assert [
        get_physical_plan(df).count("Broadcast") for df in (*search_dfs, deduplicated)
    ] == [0, 0]
    assert sorted(rows_of(deduplicated.select("text"))) == [("a b c",), ("d e f",)]


def test_grouping_does_not_broadcast_fingerprint_variants(spark, monkeypatch):
    search_dfs = frames.spy(monkeypatch, hamming, "_cells")
    groups = simhash.find_near_duplicate_groups(
        documents(spark, ["a b c", "A b c", "d e f"])
    )
    assert [get_physical_plan(df).count("Broadcast") for df in search_dfs] == [0]
    assert groups.select("component_id").distinct().count() == 2


def test_grouping_does_not_broadcast_per_document_tables(spark, monkeypatch):
    labelled_dfs = frames.spy(monkeypatch, simhash, "_labelled")
    groups = simhash.find_near_duplicate_groups(
        documents(spark, ["a b c"] * 40 + ["d e f"])
    )
    assert [
        get_physical_plan(df).count("Broadcast") for df in (*labelled_dfs, groups)
    ] == [0, 0]
    assert sorted(
        size for _, size in rows_of(groups.groupBy("component_id").count())
    ) == [1, 40]
