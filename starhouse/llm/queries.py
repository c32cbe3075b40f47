"""Named queries that run the corpus operators on a corpus directory with production settings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starhouse.concurrency import run_concurrently
from starhouse.llm import (
    decontamination,
    licenses,
    packing,
    pii,
    quality_rules,
    simhash,
    warc,
)
from starhouse.llm.corpus import Corpus, in_fold
from starhouse.llm.language_model import LanguageModel
from starhouse.llm.lexicon import score_texts
from starhouse.llm.quality_classifier import QualityClassifier
from starhouse.llm.tokens import count_tokens, get_default_tokenizer_path
from starhouse.llm.word_model import WordModel
from starhouse.scratch import new_scratch_path

CORE_PII_KINDS = ("email", "ip", "card", "phone")
MIN_QUALITY_SCORE = 0.7


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(Corpus(spark, data_dir).documents, get_default_tokenizer_path())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its ``kept`` and ``abusive`` flags.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    docs = Corpus(spark, data_dir).documents
    flag_names = ("kept", "abusive")
    quality_df = quality_rules.assess_quality(docs, flags=[quality_rules.ABUSE_RULE])
    metrics = {name: col(name) for name in quality_df.columns if name not in flag_names}
    base_failed = reduce(
        or_, (rule.rejects(metrics) for rule in quality_rules.BASE_RULES)
    )
    return quality_df.select(*metrics, base_failed.alias("base_failed"), *flag_names)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the unigram and context-mixing models.

    Both models are trained on four of five folds; the remaining fold is flagged ``held_out``.
    """
    docs = Corpus(spark, data_dir).documents
    held_out = in_fold(1, 5)
    train_df = docs.filter(~held_out)
    baseline, model = run_concurrently(
        spark, lambda: WordModel.train(train_df), lambda: LanguageModel.train(train_df)
    )
    return score_texts(
        docs, *run_concurrently(spark, baseline.lexicon, model.lexicon)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        col("word_score").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the core PII kinds."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        sha2(_format_spans(filter_spans(*CORE_PII_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces_df = packing.tokenize_and_split(
        Corpus(spark, data_dir).documents, get_default_tokenizer_path()
    )
    return packing.pack_pieces(pieces_df.drop("token_ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return decontamination.find_contamination(docs, corpus.benchmark).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, most restrictive terms and notice spans."""
    best_match = get("matches", 0)
    return licenses.scan_licenses(Corpus(spark, data_dir).documents).select(
        "doc_id",
        best_match["license"].alias("license"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        "terms",
        size("matches").cast("long").alias("n_notices"),
        _format_spans(col("matches"), "license").alias("notices"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(Corpus(spark, data_dir).pages, archive_dir)
    records_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality. One of four folds is ``held_out`` from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    docs = corpus.documents
    classifier = QualityClassifier.fit(docs, corpus.labels.filter(~held_out))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(entries, ",")
