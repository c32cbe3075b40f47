"""Tests for the vectorized encoder against ``tokenizers``, and for sequence packing invariants."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starhouse.llm import packing, tokens
from starhouse.llm.batches import MemoizedFunction, iter_chunks
from starhouse.llm.bpe import MergeTable
from starhouse.llm.ragged import to_list_array
from tests.compare import get_physical_plan, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENT_STRATEGY = st.sampled_from(
    ["'s", "'LL", "'", " ", "\n", "aa", "a", "<|endoftext|>", "é", "!"]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    encode = tokens.Encoder(spark, path)
    reference = Tokenizer.from_file(path)

    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            to_list_array(*encode(pa.array(texts, pa.string()))).to_pylist() == expected
        )

    return check


def test_token_ids_match_reference_for_edge_case_texts(assert_same_ids):
    assert_same_ids([text or "" for text in EDGE_CASE_TEXTS])


def test_token_ids_match_reference_for_latin_characters_in_varied_contexts(
    assert_same_ids,
):
    assert_same_ids([f"{c} a{c}b 1{c}2 !{c}? '{c}{c}" for c in map(chr, range(0x400))])


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_texts(assert_same_ids, texts):
    assert_same_ids(texts)


def test_merge_table_rejects_dependency_on_later_merge():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(2, 0, 3), (0, 1, 2)])


def test_count_tokens_prunes_columns_and_avoids_shuffle(spark, corpora):
    docs = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    plan = get_physical_plan(
        tokens.count_tokens(docs, tokens.get_default_tokenizer_path())
    )
    assert "struct<doc_id:bigint,text:string>" in plan and "Exchange" not in plan


def test_chunks_respect_size_limit_without_splitting_texts():
    texts = pa.array(["ab", "", "cd", "e", "too long", "f"])
    chunks = [chunk.to_pylist() for chunk in iter_chunks(texts, 4)]
    assert chunks == [["ab", "", "cd"], ["e"], ["too long"], ["f"]]


def test_full_cache_recomputes_uncached_keys():
    computed = []

    def identity(keys):
        computed.append(keys.to_pylist())
        return keys

    memoized = MemoizedFunction(identity, max_bytes=40)
    for keys in ([5, 6, 5], [7, 6], [5, 7]):
        assert memoized(pa.array(keys)).to_pylist() == keys
    assert computed == [[5, 6], [7], [7]]


def test_best_two_fit_uses_two_short_pieces_when_greedy_is_suboptimal():
    count = 10**9
    layouts = packing.best_two_fit(
        {51: count, 40: count, 30: 2 * count, 26: count, 23: count}, 100
    )
    assert list(layouts) == [({51: 1, 26: 1, 23: 1}, count), ({40: 1, 30: 2}, count)]


@pytest.mark.parametrize("seed", range(8))
def test_packing_plan_assigns_each_piece_once_with_bounded_layout_count(seed):
    rng, capacity = random.Random(seed), 200
    lengths = rng.sample(range(1, capacity + 1), 25 * seed)
    histogram = {
        length: rng.randrange(1, 10 ** rng.randint(1, 12)) for length in lengths
    }
    layouts = list(packing.best_two_fit(histogram, capacity))
    packed_counts = Counter()
    for pieces, repeats in layouts:
        assert 0 < sum(length * count for length, count in pieces.items()) <= capacity
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == histogram and len(layouts) <= 3 * capacity


def test_documents_round_trip_through_assembled_sequences(spark, library_tokenizer):
    texts = [
        None,
        "a " * 31,
        "a " * 32,
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    pieces = packing.tokenize_and_split(
        documents(spark, texts), tokens.get_default_tokenizer_path(), 32, end_id=9
    )
    packed = packing.pack_pieces(pieces, 32)
    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids, _ in rows_of(packing.assemble_sequences(packed))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    placements = packed.select("doc_id", "piece", "sequence_id", "offset", "length")
    reconstructed = [[] for _ in texts]
    for doc_id, _, sequence_id, offset, length in sorted(rows_of(placements)):
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    encodings = (
        library_tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    assert reconstructed == [[*encoding.ids, 9] for encoding in encodings]


def test_pack_pieces_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9L AS length"), capacity=8
        )
