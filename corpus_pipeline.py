"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves its input columns. Each result is materialized in the shared
checkpoint directory, so losing an executor only requires recomputing part of one stage.

The first stage drops null and empty texts and the second drops duplicate rows, but every stage
accepts them, as well as empty tables, nulls in any column and extra columns with any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm import decontamination, packing, pii, quality_rules, simhash
from starhouse.llm.corpus import Corpus
from starhouse.llm.tokens import get_default_tokenizer_path
from starhouse.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the corpus benchmark."""
    contamination = decontamination.find_contamination(
        docs, Corpus(spark, sf_dir).benchmark
    )
    return decontamination.drop_contaminated(contamination)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update the length of changed texts."""
    return pii.mask_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token chunk a position in a training sequence."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, get_default_tokenizer_path())
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
