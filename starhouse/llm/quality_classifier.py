"""Score document quality with a k-nearest-neighbours classifier.

Latent semantic analysis (LSA) reduces term frequencies to low-dimensional embeddings. Embeddings of
a bounded sample of labelled documents are broadcast, and an exact nearest-neighbour search runs
against them in blocks. Scoring requires no shuffle and uses only the text.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from starhouse.functions.vectors import from_matrix, to_matrix
from starhouse.llm.batches import map_texts
from starhouse.llm.text_features import N_TERMS, compute_term_frequencies

MAX_EXAMPLES = 8_192
DIMENSIONS = 48
NEIGHBOURS = 15

_BLOCK_ROWS = 256
# Similarities within this tolerance are ties, so rounding error cannot affect neighbour selection.
_EPSILON = 1e-9
# Weight of the class prior (the mean label), which sets the score when no neighbour is similar.
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model holding the LSA projection, normalized training embeddings and their labels."""

    centre: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` documents, sampled by a hash of their ID.

        ``labels_df`` has a ``doc_id`` and a ``quality`` of 0 or 1. Other values and null IDs are
        ignored. For duplicate IDs, labels are averaged and the text that sorts first is used.
        """
        term_freqs, labels = _sample_training_examples(docs, labels_df, max_examples)
        centre = term_freqs.sum(axis=0, dtype=np.float64) / max(len(term_freqs), 1)
        centred = term_freqs - centre
        eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
        projection = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:].copy()
        return cls(centre, projection, _l2_normalize(centred @ projection), labels)

    def score(self, docs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1]; higher means label 1 is likelier.

        The score is the mean label of the nearest neighbours, including ties at the cutoff,
        weighted by cosine similarity. It is 0.5 if there are no training examples. Null and empty
        texts are scored as having no words. Null IDs and duplicate rows are processed normally,
        extra columns are ignored, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            model = QualityClassifier(*broadcast_model.value)
            blocks = (
                texts[i : i + _BLOCK_ROWS] for i in range(0, len(texts), _BLOCK_ROWS)
            )
            return [
                np.concatenate([model.vote(model.embed(b), neighbours) for b in blocks])
            ]

        score = map_texts("text", score_batch, "score double")["score"]
        return docs.select("doc_id", score.alias("score"))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized LSA embeddings of the texts."""
        return _l2_normalize(
            (compute_term_frequencies(texts) - self.centre) @ self.projection
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Score a block of unit vectors by similarity-weighted nearest-neighbour voting."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        cutoff_idx = max(len(self.labels) - neighbours, 0)
        cutoffs = np.partition(similarities, cutoff_idx, axis=1)[:, [cutoff_idx]]
        row_idx, neighbour_idx = np.nonzero(
            similarities > np.maximum(cutoffs - _EPSILON, 0)
        )
        weights = similarities[row_idx, neighbour_idx]
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        total_weight = np.bincount(row_idx, weights, len(vectors))
        return (positive_weight + _PRIOR_WEIGHT * self.labels.mean()) / (
            total_weight + _PRIOR_WEIGHT
        )


def _sample_training_examples(
    docs: DataFrame, labels_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term frequencies and labels of at most ``limit`` labelled documents."""
    quality = col("quality").cast("double")
    avg_labels_df = (
        labels_df.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    matched_df = avg_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [from_matrix(compute_term_frequencies(texts).astype(np.float32))]

    term_freqs = map_texts("text", featurize_batch, "terms array<float>")[
        "terms"
    ].alias("terms")
    table = (
        examples_df.select("doc_id", "label", term_freqs).toArrow().sort_by("doc_id")
    )
    return to_matrix(table["terms"]).reshape(-1, N_TERMS), table["label"].to_numpy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON)
