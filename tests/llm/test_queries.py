"""Tests for all corpus queries against SQL or Python references on sample, edge-case and empty data."""

import hashlib
import math
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from starhouse.llm.__main__ import main
from starhouse.registry import discover_queries, load_sql_definitions
from tests.compare import assert_same_rows, assert_same_table, connect, rows_of
from tests.llm import plain
from tests.llm.samples import odd_corpus, write_corpus

CORPORA = ("sample", "odd", "empty")
QUERIES = discover_queries(["llm"])
SQL = load_sql_definitions(["llm"])


def parametrize_query(query, *corpora):
    return pytest.mark.parametrize(
        "query, corpus", [(query, c) for c in corpora or CORPORA]
    )


@pytest.fixture(scope="module")
def running(request, spark, shuffling_spark, corpora):
    """Submit each required query once. Automatic broadcasts are disabled for the "odd" corpus."""

    def run_query(query, corpus):
        session = shuffling_spark if corpus == "odd" else spark
        return QUERIES[query](session, corpora[corpus]).toArrow()

    required_runs = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["corpus"])
        for item in request.session.items
        if item.module is request.module and "report" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {key: pool.submit(run_query, *key) for key in required_runs}


@pytest.fixture
def report(running, query, corpus):
    return running[query, corpus].result()


@pytest.fixture
def docs(corpora, corpus):
    path = f"{corpora[corpus]}/documents.parquet"
    return rows_of(pq.read_table(path, columns=["doc_id", "text"]))


@pytest.fixture
def labelled(report, corpora, corpus):
    return report.to_pandas().merge(
        pq.read_table(f"{corpora[corpus]}/labels.parquet").to_pandas()
    )


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("query", list(SQL))
def test_query_matches_sql_definition(report, query, corpora, corpus):
    with connect(corpora[corpus]) as db:
        assert_same_table(report, db.sql(SQL[query]).to_arrow_table())


@parametrize_query("simhash_groups")
def test_simhash_groups_match_pairwise_comparison(report, docs):
    fingerprinted = [(doc_id, plain.simhash(text)) for doc_id, text in docs]
    component_ids = plain.connected_components(
        fingerprint for _, fingerprint in fingerprinted
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprinted if row[0] is not None
    ):
        min_doc_ids.setdefault(component_ids[fingerprint], doc_id)
    assert_same_rows(
        report,
        [
            (i, f"{fingerprint:016x}", min_doc_ids.get(component_ids[fingerprint]))
            for i, fingerprint in fingerprinted
        ],
    )


@parametrize_query("token_counts")
def test_token_counts_match_reference_tokenizer(report, docs, library_tokenizer):
    texts = [text or "" for _, text in docs]
    counts = map(len, library_tokenizer.encode_batch(texts, add_special_tokens=False))
    expected = [
        (d[0], len(t.encode()), n, n > 2_048) for d, t, n in zip(docs, texts, counts)
    ]
    assert_same_rows(report, expected)


@parametrize_query("quality_verdicts", "sample")
def test_rules_accept_high_quality_and_reject_low_quality_documents(labelled):
    assert labelled.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert labelled.query("quality == 0").kept.mean() < 0.03


@parametrize_query("language_model_scores")
def test_baseline_matches_reference_unigram_model(report, docs):
    tokenized_docs = [(doc_id, [*plain.words(text), None]) for doc_id, text in docs]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if not in_fold(doc_id, 1, 5)
        for t in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            in_fold(doc_id, 1, 5),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(report.drop_columns(["score", "bits_per_byte"]), expected)
    assert all(-math.inf < score < 0 for score in report["score"].to_pylist())


@parametrize_query("language_model_scores", "sample")
def test_held_out_prose_has_low_bits_per_byte(labelled):
    assert labelled.query("held_out and quality == 1").bits_per_byte.median() < 2.6


@parametrize_query("pii_spans")
def test_core_pii_spans_match_reference_and_are_listed_first(report, docs):
    expected = []
    for doc_id, text in docs:
        spans = plain.find_core_pii(text)
        type_counts = Counter(pii_type for pii_type, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(type_counts[k] for k in ("email", "ip", "card", "phone")),
                digest,
            )
        )
    assert_same_rows(report.drop_columns("spans"), expected)
    for _, *counts, digest, spans in rows_of(report):
        core_spans = ",".join(spans.split(",")[: sum(counts)])
        assert hashlib.sha256(core_spans.encode()).hexdigest() == digest


@parametrize_query("packed_pieces")
def test_pieces_match_reference_token_ids_and_pack_near_optimally(
    report, docs, library_tokenizer
):
    expected = []
    for doc_id, text in docs:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2_048)):
            piece = ids[start : start + 2_048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, piece_index, start, len(piece), checksum))
    assert_same_rows(report.drop_columns(["sequence_id", "offset"]), expected)

    pieces = report.to_pandas().sort_values("offset")
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (end_offsets == pieces.offset + pieces.length).all() and (
        end_offsets <= 2_048
    ).all()
    assert pieces.sequence_id.nunique() <= 1.005 * plain.bin_count_lower_bound(
        list(pieces.length), 2_048
    )


@parametrize_query("stated_licenses")
def test_licenses_match_substring_search(report, docs):
    license_by_notice = {
        "licensed under the gnu general public license, version 3": "GPL-3.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
        "released under the mit license": "MIT",
        "licensed under the apache license, version 2.0": "Apache-2.0",
    }

    def normalize(text):
        return "".join(filter(str.isalnum, (text or "").lower()))

    expected = [
        (
            doc_id,
            next(
                (
                    name
                    for notice, name in license_by_notice.items()
                    if normalize(notice) in normalized_text
                ),
                None,
            ),
        )
        for doc_id, normalized_text in (
            (doc_id, normalize(text)) for doc_id, text in docs
        )
    ]
    assert_same_rows(report.select(["doc_id", "license"]), expected)


@parametrize_query("quality_scores")
def test_every_document_is_scored_by_text_only(report, docs):
    expected_folds = [(doc_id, in_fold(doc_id, 2, 4)) for doc_id, _ in docs]
    assert_same_rows(report.select(["doc_id", "held_out"]), expected_folds)
    texts = dict(docs)
    id_counts = Counter(doc_id for doc_id, _ in docs)
    score_by_text = {}
    for doc_id, _, score, predicted in rows_of(report):
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if id_counts[doc_id] == 1:
            assert score_by_text.setdefault(
                texts[doc_id] or "", score
            ) == pytest.approx(score)


@parametrize_query("quality_scores", "sample")
def test_held_out_predictions_are_accurate_for_both_classes(labelled):
    positive_rates = labelled.query("held_out").groupby("quality").predicted.mean()
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.95


@parametrize_query("quality_scores", "odd")
def test_held_out_labels_do_not_leak_into_quality_scores(
    spark, tmp_path, report, query
):
    tables = odd_corpus()
    tables["labels"] = [
        (i, 1 - q if in_fold(i, 2, 4) and q else q) for i, q in tables["labels"]
    ]
    assert tables != odd_corpus()
    assert_same_rows(
        QUERIES[query](spark, write_corpus(tmp_path, tables)), rows_of(report)
    )


@parametrize_query("language_model_scores", "odd")
def test_held_out_texts_do_not_leak_into_other_scores(spark, tmp_path, report, query):
    tables = odd_corpus()
    new_id = next(n for n in range(1_000, 2_000) if in_fold(n, 1, 5))
    tables["documents"].append((new_id, "entirely new words " * 500))
    scores = QUERIES[query](spark, write_corpus(tmp_path, tables))
    assert_same_rows(scores.where(f"NOT doc_id <=> {new_id}"), rows_of(report))


def test_cli_writes_query_result(spark, corpora, tmp_path):
    main(["stated_licenses", "--data", corpora["odd"], "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out")["license"].drop_null().to_pylist() == ["MIT"]
