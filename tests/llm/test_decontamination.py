"""Tests for the FM-index against a linear scan, and removal spans across block and shard sizes."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from starhouse.llm.fm_index import FmIndex, build_suffix_array
from starhouse.llm.ragged import lengths_to_offsets
from starhouse.sources.parquet import create_small_df
from tests.compare import get_physical_plan, rows_of
from tests.llm.samples import documents

BENCHMARK_ITEMS = [
    (1, "one two three four"),
    (2, "three four five"),
    (10, "É"),
    (11, "six seven"),
    (12, ""),
]
DECONTAMINATION_CASES = {
    "Né: ONE, two-three four five! rest": "Né: ! rest",
    "x É six seven y one two three": "x  y ",
    "two three, but six": "two three, but six",
    "seven é": "seven é",
    "": "",
    None: None,
}


@pytest.fixture(scope="module")
def tables(spark):
    return documents(spark, DECONTAMINATION_CASES), create_small_df(
        spark, "item_id bigint, text string", BENCHMARK_ITEMS
    )


@settings(deadline=None, database=None)
@given(
    text=st.lists(st.integers(1, 4), max_size=200),
    phrases=st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), min_size=1),
)
def test_fm_index_finds_all_phrase_occurrences(text, phrases):
    index = FmIndex(np.array(text, np.int64))
    symbols = np.array([s if s in text else -1 for phrase in phrases for s in phrase])
    offsets = lengths_to_offsets(list(map(len, phrases)))
    for phrase, row, count in zip(
        phrases, *index.search(symbols, offsets[:-1], np.diff(offsets))
    ):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_suffix_array_is_sorted_for_repetitive_text():
    text = [1, 2] * 300 + [1] * 200 + [0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


def test_removes_merged_spans_without_matching_across_documents(tables):
    findings = find_contamination(*tables, window_words=3)
    assert [text for _, text in rows_of(remove_contaminated_spans(findings))] == list(
        DECONTAMINATION_CASES.values()
    )
    assert rows_of(drop_contaminated(findings).select("doc_id")) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert "Exchange" not in get_physical_plan(findings)


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 1}, {"block_bytes": 12, "shard_bytes": 70}]
)
def test_results_are_independent_of_block_and_shard_size(tables, limits):
    findings = find_contamination(*tables, window_words=3, **limits).filter("n_hit > 0")
    actual = [
        (row.n_hit, [tuple(span) for span in row.spans], row["items"])
        for row in findings.orderBy("doc.doc_id").collect()
    ]
    assert actual == [
        (5, [(1, 6, 4, 28)], ["1", "2"]),
        (6, [(1, 4, 2, 13), (5, 8, 16, 29)], ["1", "10", "11"]),
    ]


def test_multi_block_results_match_single_block_for_duplicate_texts(shuffling_spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1, *range(2, 20))
        for text in DECONTAMINATION_CASES
    ]
    docs = create_small_df(shuffling_spark, "doc_id bigint, text string", rows)
    docs = docs.withColumns({"digest": docs.text, "more": docs.doc_id})
    benchmark = create_small_df(
        shuffling_spark, "item_id bigint, text string", BENCHMARK_ITEMS
    )
    single_block, multi_block = (
        find_contamination(docs, benchmark, 3, block_bytes=n) for n in (999, 25)
    )
    assert sorted(map(repr, rows_of(multi_block))) == sorted(
        map(repr, rows_of(single_block))
    )


def test_empty_benchmark_drops_no_documents(tables):
    docs, benchmark = tables
    assert drop_contaminated(
        find_contamination(docs, benchmark.limit(0))
    ).count() == len(DECONTAMINATION_CASES)
