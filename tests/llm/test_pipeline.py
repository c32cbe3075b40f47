"""Tests for each pipeline stage in isolation on edge-case input, and for the end-to-end run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.concurrency import run_concurrently
from starhouse.llm.corpus import Corpus
from starhouse.registry import load_sql_definitions
from tests.compare import assert_same_rows, connect, rows_of
from tests.llm import plain
from tests.llm.samples import CONFLICTING_COLUMNS


def apply_each_stage(spark, corpus_dir):
    docs = Corpus(spark, corpus_dir).documents
    names, stages = zip(*corpus_pipeline.STAGES)
    jobs = (
        lambda stage=stage: stage(spark, docs, corpus_dir).toArrow() for stage in stages
    )
    return docs.toArrow(), dict(zip(names, run_concurrently(spark, *jobs)))


def select_doc_ids(corpus_dir, query, condition):
    with connect(corpus_dir) as db:
        definition = load_sql_definitions(["llm"])[query]
        return db.sql(f"SELECT doc_id FROM ({definition}) WHERE {condition}").fetchall()


def deduplicate_docs(docs):
    fingerprinted = [(doc, plain.simhash(doc[1])) for doc in docs]
    component_ids = plain.connected_components(
        fingerprint for _, fingerprint in fingerprinted
    )
    representatives = {}
    for doc, fingerprint in sorted(
        fingerprinted, key=lambda row: (row[0][0] is None, row[0][0] or 0)
    ):
        representatives.setdefault(component_ids[fingerprint], doc)
    return list(representatives.values())


@pytest.fixture(scope="module")
def odd(shuffling_spark, corpora):
    return apply_each_stage(shuffling_spark, corpora["odd"])


def test_stages_handle_empty_input_and_preserve_column_types(spark, corpora):
    docs, results = apply_each_stage(spark, corpora["empty"])
    assert [len(table) for table in results.values()] == [0] * 5
    assert all(
        table.schema.types == docs.schema.types for table in list(results.values())[:-1]
    )


@pytest.mark.parametrize(
    "stage, query, condition",
    [
        ("quality_rules", "quality_verdicts", "kept"),
        ("benchmark_decontamination", "benchmark_overlap", "NOT contaminated"),
    ],
)
def test_filter_stage_keeps_valid_rows_unchanged(odd, corpora, stage, query, condition):
    docs, results = odd
    assert_same_rows(
        results[stage].select(["doc_id"]),
        select_doc_ids(corpora["odd"], query, condition),
    )
    assert set(rows_of(results[stage])) < set(rows_of(docs))


def test_deduplication_keeps_one_row_per_group(odd):
    docs, results = odd
    deduplicated = results["simhash_near_dedup"]
    assert_same_rows(
        deduplicated.select(["doc_id"]),
        [d[:1] for d in deduplicate_docs(rows_of(docs))],
    )
    assert set(rows_of(deduplicated)) < set(rows_of(docs))


def test_masking_updates_text_and_length_only_for_rows_with_pii(odd):
    docs, results = odd
    assert results["pii"].column_names[5:] == CONFLICTING_COLUMNS
    for before, after in zip(rows_of(docs), rows_of(results["pii"]), strict=True):
        if plain.find_core_pii(before[1]):
            assert not plain.find_core_pii(after[1]) and after[4] == len(after[1])
        else:
            assert after == before


def test_pipeline_packs_documents_that_pass_all_stages(
    spark, corpora, library_tokenizer
):
    corpus_dir = corpora["sample"]
    docs = rows_of(Corpus(spark, corpus_dir).documents)
    high_quality_ids = set(select_doc_ids(corpus_dir, "quality_verdicts", "kept"))
    uncontaminated_ids = set(
        select_doc_ids(corpus_dir, "benchmark_overlap", "NOT contaminated")
    )
    deduplicated = deduplicate_docs(doc for doc in docs if doc[:1] in high_quality_ids)
    expected_texts = {
        doc[0]: doc[1] for doc in deduplicated if doc[:1] in uncontaminated_ids
    }

    packed = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").agg(F.sum("length"))
    )
    n_tokens = dict(rows_of(packed))
    assert n_tokens.keys() == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        n_unmasked_tokens = (
            len(library_tokenizer.encode(text, add_special_tokens=False)) + 1
        )
        if plain.find_core_pii(text):
            assert n_tokens[doc_id] < n_unmasked_tokens
        elif not any(map(str.isdigit, text)):
            assert n_tokens[doc_id] == n_unmasked_tokens
