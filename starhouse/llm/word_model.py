"""A unigram model with additive smoothing, used as a baseline for language models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, octet_length

from starhouse.llm.batches import count_terms
from starhouse.llm.lexicon import Lexicon, TermTotals, get_most_frequent, score_texts
from starhouse.llm.ragged import to_list_array
from starhouse.llm.words import split_words
from starhouse.scratch import materialize_observed

SMOOTHING = 0.5
BROADCAST_WORDS = 250_000

_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class WordModel:
    """Unigram counts of the lowercased training words, plus one end-of-text token per text."""

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> WordModel:
        """Count the tokens in every row, including duplicates."""
        word_counts, totals = materialize_observed(
            count_terms(docs, lambda texts: split_words(texts).values, "string"),
            "words",
            distinct=count("*"),
            words=coalesce(F.sum("count"), lit(0)),
        )
        n_texts = docs.count()
        return cls(
            word_counts,
            n_texts,
            totals["words"] + n_texts,
            totals["distinct"] + bool(n_texts),
        )

    def score(
        self, docs: DataFrame, broadcast_words: int = BROADCAST_WORDS
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and ``word_score``.

        Given ``N`` training tokens and vocabulary size ``V``, a token with count ``c`` has
        probability ``(c + 0.5) / (N + 0.5 * (V + 1))`` and is known if ``c`` is nonzero. The score
        is the sum of the tokens' log10 probabilities.

        A null or empty text has only the end-of-text token. Null ids and duplicate rows are scored
        normally, extra columns are ignored, and empty input returns no rows.
        """
        return score_texts(docs, self.lexicon(broadcast_words))

    def lexicon(self, broadcast_words: int = BROADCAST_WORDS) -> Lexicon:
        """Build a lexicon for computing the ``score`` columns alongside those of other models."""
        # A token's value is its log probability minus that of an unseen token.
        value = log10(1 + col("count") / SMOOTHING).alias("value")
        short_words = self.words.filter(octet_length("term") <= _BROADCAST_WORD_BYTES)
        top_words = get_most_frequent(short_words, broadcast_words).select(
            "term", value
        )
        return Lexicon(
            _words, top_words, lambda _: self.words.select("term", value), self._report
        )

    def _report(self, totals: TermTotals) -> list[Column]:
        n_tokens = totals.n_terms + 1
        unseen_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        end_token_value = math.log10(1 + self.n_texts / SMOOTHING)
        return [
            n_tokens.alias("n_tokens"),
            (totals.n_valued + min(self.n_texts, 1)).alias("n_known"),
            (totals.total + end_token_value + n_tokens * unseen_log_prob).alias(
                "word_score"
            ),
        ]


def _words(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    return to_list_array(words.values, words.offsets)
