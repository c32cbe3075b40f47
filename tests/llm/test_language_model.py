"""Tests that context-mixing probabilities are normalized and training improves held-out scores."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import batches, mixer
from starhouse.llm.language_model import LanguageModel, extract_byte_windows
from starhouse.llm.word_model import WordModel
from starhouse.llm.words import split_words
from tests.compare import assert_same_rows, rows_of
from tests.llm import plain
from tests.llm.samples import documents, generate_text

TRAINING_TEXTS = [None, "", *(generate_text(seed, 400) for seed in range(60))]
HELD_OUT_TEXT = generate_text(100, 3_000)
SHARD_WINDOWS = 10_000


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(documents(spark, TRAINING_TEXTS), SHARD_WINDOWS)


def scores(spark, model, *texts):
    return rows_of(
        model.score(documents(spark, texts)).orderBy("doc_id").drop("doc_id")
    )


def windows_of(*texts):
    return extract_byte_windows(pa.array([text or "" for text in texts])).values


def bit_counts(texts):
    """Build a single table of bit counts for all contexts, without Spark."""
    keys = np.concatenate(
        [mixer.context_key(windows_of(*texts), order) for order in range(6)]
    )
    return mixer.BitCounts(keys, np.ones(len(keys)))


def test_windows_contain_current_and_previous_five_bytes_of_same_text():
    windows = extract_byte_windows(pa.array([" Ab \n c", "", "abcdefg"]))
    decoded = [
        int(window).to_bytes(6, "big").lstrip(b"\t") for window in windows.values
    ]
    assert decoded[:6] == [b"a", b"ab", b"ab ", b"ab c", b"ab c\n", b"\n"]
    assert decoded[-2:] == [b"bcdefg", b"cdefg\n"] and list(windows.lengths) == [
        5,
        1,
        8,
    ]


def test_bit_counts_cover_every_bit_and_context_order():
    texts = ["é ab ab", "é ab ab", None]
    expected = Counter()
    for text in texts:
        data = b"\t" * 5 + " ".join(plain.words(text)).encode() + b"\n"
        for pos in range(5, len(data)):
            for order in range(6):
                base_key = int.from_bytes(
                    b"\1" + data[pos - order : pos] + b"\0", "big"
                )
                for bit_index, bit in enumerate(f"{data[pos]:08b}"):
                    expected[
                        base_key + int("1" + f"{data[pos]:08b}"[:bit_index], 2),
                        int(bit),
                    ] += 1
    nodes = [*{node for node, _ in expected}, int.from_bytes(b"\1new\1", "big")]
    for bit, counts in enumerate(bit_counts(texts).get(np.array(nodes))):
        assert list(counts) == [expected[node, bit] for node in nodes]


@pytest.mark.parametrize("broadcast_windows", [0, 2_000, 10**6])
def test_sharded_scores_match_single_table_scores(shuffling_spark, broadcast_windows):
    model = LanguageModel.train(
        documents(shuffling_spark, TRAINING_TEXTS), SHARD_WINDOWS
    )
    assert model.n_windows > 2 * SHARD_WINDOWS
    texts = [HELD_OUT_TEXT, None, "unseen " * 900]
    all_counts = bit_counts(TRAINING_TEXTS)
    costs = [
        mixer.Mixer(all_counts, model.parameters).costs(windows_of(text))
        for text in texts
    ]
    scored = model.score(documents(shuffling_spark, texts), broadcast_windows).orderBy(
        "doc_id"
    )
    expected = [bits.mean(dtype=float) for bits in costs]
    assert [bits_per_byte for *_, bits_per_byte in rows_of(scored)] == pytest.approx(
        expected
    )


def test_text_in_another_script_does_not_change_context_counts():
    # Synthetic data: random Cyrillic letters, which produce many distinct contexts.
    cyrillic_text = "".join(
        random.Random(0).choices("абвгдежзиклмнопрстуфхцчшщыэюя", k=200_000)
    )
    nodes = (mixer.context_key(windows_of(HELD_OUT_TEXT)[5:], 5) & ~255) + 1
    base_counts = bit_counts(TRAINING_TEXTS)
    mixed_counts = bit_counts([*TRAINING_TEXTS, cyrillic_text])
    assert np.array_equal(base_counts.get(nodes), mixed_counts.get(nodes))


@pytest.mark.parametrize("context", [b"anbe ", b"\t\t\t\t\t", b"zzzzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = int.from_bytes(context, "big") * 256 + np.arange(256)
    costs = mixer.Mixer(bit_counts(TRAINING_TEXTS), model.parameters).costs(windows)
    assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_and_adaptive_map_each_reduce_held_out_loss(spark, model):
    initial_params = mixer.initial_parameters()
    variants = (
        model.parameters,
        np.where(initial_params > 0, model.parameters, 0),
        initial_params,
    )
    costs = [
        scores(spark, replace(model, parameters=p), HELD_OUT_TEXT)[0][1]
        for p in variants
    ]
    assert costs == sorted(costs) and costs[0] < 2.6


def test_score_penalizes_garbled_text_and_ignores_case_and_whitespace(spark, model):
    # Deliberately corrupted for the test.
    garbled = "".join(random.Random(0).sample(HELD_OUT_TEXT, len(HELD_OUT_TEXT)))
    reformatted = HELD_OUT_TEXT.replace(" ", " \t").replace("a", "A")
    clean_score, garbled_score, reformatted_score = scores(
        spark, model, HELD_OUT_TEXT, garbled, reformatted
    )
    assert garbled_score[1] > 2 * clean_score[1] and reformatted_score == clean_score


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = LanguageModel.train(documents(spark, []))
    expected = [pytest.approx((-n_bytes * math.log10(256), 8)) for n_bytes in (4, 1)]
    assert scores(spark, untrained, "abc", None) == expected


def test_word_model_scores_are_independent_of_broadcast_limit(shuffling_spark):
    baseline = WordModel.train(documents(shuffling_spark, TRAINING_TEXTS))
    docs = documents(shuffling_spark, [HELD_OUT_TEXT, None, "unseen " * 9])
    low_limit_scores, high_limit_scores = (
        baseline.score(docs, broadcast_words=n) for n in (25, 10**6)
    )
    assert_same_rows(low_limit_scores, rows_of(high_limit_scores))


def test_term_counts_are_exact_when_tasks_flush_early(spark, monkeypatch):
    monkeypatch.setattr(batches, "_MAX_HELD_BYTES", 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = documents(session, TRAINING_TEXTS)
    counts = batches.count_terms(
        docs, lambda texts: split_words(texts).values, "string"
    )
    assert dict(rows_of(counts)) == Counter(
        w for text in TRAINING_TEXTS for w in plain.words(text)
    )
