"""Detect license notices by aligning texts with templates using patience diff.

A template word is *covered* if it is aligned together with an adjacent word, so isolated common
words are ignored. This also gives a lossless prefilter: only regions with enough of a template's
bigrams can reach the coverage threshold, and only those are aligned. Each region is aligned one
window at a time, so all its notices are found in time linear in its length. Matching ignores case
and punctuation and requires no shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, lit, try_element_at

from starhouse.llm.batches import map_texts
from starhouse.llm.license_notices import NOTICES, LICENSE_CATEGORIES, NoticeTemplate
from starhouse.llm.patience import Pair, align
from starhouse.llm.ragged import to_list_array, run_start_mask
from starhouse.llm.words import NON_ALPHANUMERIC, WordBatch, lookup_indices, split_words

MIN_COVERAGE = 0.8
# Maximum run of unrelated words, such as names and addresses, allowed inside a notice.
MAX_GAP_WORDS = 20

# An alignment window holds the bigrams of this many copies of its template.
_WINDOW_LENGTH_FACTOR = 2
_MATCHES_SCHEMA = "matches array<struct<license string, terms string, coverage double, start bigint, end bigint>>"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``matches`` and the most restrictive ``terms`` among them.

    A match has a ``license``, its category as ``terms``, the template ``coverage``, and ``start``
    and ``end`` offsets in code points. Matches are ranked by most covered minus missing words, then
    by earliest position. Every occurrence of a notice is reported, but only the best of overlapping
    matches is kept. ``terms`` is null when nothing matches, as for null or empty text. Long text is
    not truncated. Null ids and duplicate rows are scanned normally, extra columns are ignored, and
    empty input returns no rows.
    """
    scanner = _LicenseScanner(notices, min_coverage)
    scanned = docs.select(
        "doc_id",
        map_texts("text", scanner, _MATCHES_SCHEMA)["matches"].alias("matches"),
    )
    categories = array_intersect(lit(list(LICENSE_CATEGORIES)), "matches.terms")
    return scanned.withColumn("terms", try_element_at(categories, lit(-1)))


class _Match(NamedTuple):
    """A template match. Sorts by text index, then best match first."""

    text: int
    shortfall: int
    first_word: int
    end_word: int
    notice: int
    coverage: float


class _LicenseScanner:
    def __init__(self, notices: Sequence[NoticeTemplate], min_coverage: float) -> None:
        self._notices = notices
        self._min_coverage = min_coverage
        template_words = _tokenize([notice.text for notice in notices])
        self._vocabulary = template_words.values.unique()
        self._templates = self._coded(template_words)
        self._key_words = self._coded(
            _tokenize([notice.key_words for notice in notices])
        )
        self._pairs = [
            _encode_bigram_keys(np.array(template, np.int64))
            for template in self._templates
        ]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, NON_ALPHANUMERIC)
        matches = _drop_overlapping_matches(self._matches(words), len(words.values))
        locations = np.array([match[:4] for match in matches], np.int64).reshape(-1, 4)
        starts, ends = words.character_spans(locations[:, 2], locations[:, 3])
        fields = {
            "license": pa.array(
                [self._notices[m.notice].license for m in matches], pa.string()
            ),
            "terms": pa.array(
                [self._notices[m.notice].terms for m in matches], pa.string()
            ),
            "coverage": pa.array([match.coverage for match in matches], pa.float64()),
            "start": starts,
            "end": ends,
        }
        offsets = np.searchsorted(locations[:, 0], np.arange(len(texts) + 1))
        return [to_list_array(pa.record_batch(fields).to_struct_array(), offsets)]

    def _coded(self, words: WordBatch) -> list[list[int]]:
        token_ids = lookup_indices(words.values, self._vocabulary)
        return to_list_array(token_ids, words.offsets).to_pylist()

    def _matches(self, words: WordBatch) -> Iterator[_Match]:
        token_ids = lookup_indices(words.values, self._vocabulary).astype(np.int64)
        is_bigram_end = np.zeros(len(token_ids) + 1, bool)
        is_bigram_end[1:-1] = (token_ids[:-1] >= 0) & (token_ids[1:] >= 0)
        is_bigram_end[words.offsets] = False
        bigram_starts = np.flatnonzero(is_bigram_end) - 1
        bigram_keys = _encode_bigram_keys(token_ids)[bigram_starts]

        for notice_index, template in enumerate(self._templates):
            hits = bigram_starts[np.isin(bigram_keys, self._pairs[notice_index])]
            min_words = math.floor(self._min_coverage * len(template))
            for text_index, region_hits in _find_candidate_regions(
                hits, words, min_words
            ):
                yield from self._matches_in(
                    text_index, region_hits, token_ids, notice_index
                )

    def _matches_in(
        self, text_index: int, hits: list[int], token_ids: np.ndarray, notice_index: int
    ) -> Iterator[_Match]:
        """Yield all matches of one notice in a region. ``hits`` are the starts of matching bigrams."""
        size = len(self._templates[notice_index])
        pending_ranges = [(0, len(hits))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            if low >= high:
                continue
            first = hits[low]
            last = hits[min(low + _WINDOW_LENGTH_FACTOR * size, high) - 1]
            if covered := self._covered(
                token_ids[first : last + 2].tolist(), notice_index
            ):
                start = first + covered[0][0]
                end = first + covered[-1][0] + 1
                yield _Match(
                    text_index,
                    size - 2 * len(covered),
                    start,
                    end,
                    notice_index,
                    len(covered) / size,
                )
                pending_ranges += [
                    (low, bisect_left(hits, start - 1)),
                    (bisect_left(hits, end), high),
                ]
            else:
                pending_ranges.append((low + 1, high))

    def _covered(self, window: list[int], notice_index: int) -> list[Pair]:
        """Return index pairs of covered words, or [] if coverage is too low or a keyword is missing."""
        template = self._templates[notice_index]
        key_words = set(self._key_words[notice_index])
        if len(window) / len(template) < self._min_coverage or not key_words.issubset(
            window
        ):
            return []
        covered = _drop_isolated_pairs(align(window, template))
        has_key_words = key_words.issubset(template[j] for _, j in covered)
        return (
            covered
            if has_key_words and len(covered) / len(template) >= self._min_coverage
            else []
        )


def _tokenize(texts: list[str]) -> WordBatch:
    return split_words(pa.array(texts, pa.string()), NON_ALPHANUMERIC)


def _encode_bigram_keys(token_ids: np.ndarray) -> np.ndarray:
    return (token_ids[:-1] << 32) + token_ids[1:]


def _find_candidate_regions(
    hits: np.ndarray, words: WordBatch, min_words: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the text index and hits of each group of nearby bigrams covering at least ``min_words``."""
    if not len(hits):
        return
    text_indices = words.text_of(hits)
    gaps = np.diff(hits, prepend=0)
    is_region_start = run_start_mask(text_indices) | (gaps > MAX_GAP_WORDS + 2)
    bounds = np.append(np.flatnonzero(is_region_start), len(hits))
    word_counts = np.add.reduceat(
        np.where(is_region_start, 2, np.minimum(gaps, 2)), bounds[:-1]
    )
    for region in np.flatnonzero(word_counts >= min_words):
        yield int(text_indices[bounds[region]]), hits[
            bounds[region] : bounds[region + 1]
        ].tolist()


def _drop_isolated_pairs(pairs: list[Pair]) -> list[Pair]:
    aligned = set(pairs)
    return [
        (i, j)
        for i, j in pairs
        if (i - 1, j - 1) in aligned or (i + 1, j + 1) in aligned
    ]


def _drop_overlapping_matches(matches: Iterator[_Match], n_words: int) -> list[_Match]:
    selected, is_matched = [], np.zeros(n_words, bool)
    for match in sorted(matches):
        if not is_matched[match.first_word : match.end_word].any():
            is_matched[match.first_word : match.end_word] = True
            selected.append(match)
    return selected
