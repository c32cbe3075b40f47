"""Tests for patience alignment and license detection on edited, repeated and near-miss notices."""

import random
import re
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.license_notices import NOTICES
from starhouse.llm.licenses import scan_licenses
from starhouse.llm.patience import align, longest_increasing_subsequence
from tests.llm.samples import documents, generate_text

WORD_LIST_STRATEGY = st.lists(st.integers(0, 9), max_size=30)


def scan(spark, *texts):
    return scan_licenses(documents(spark, texts)).collect()


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_alignment_pairs_equal_words_in_order_and_fully_covers_exact_match(
    text, template
):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align([-1, *template, -2], template)) == len(template)


def test_aligns_words_unique_only_within_a_gap():
    assert [j for _, j in align("x-a-B-a-y", "xaBay")] == [0, 1, 2, 3, 4]


def test_each_notice_matches_only_its_own_license(spark):
    rows = scan(
        spark,
        *(
            f"{generate_text(1, 30)}{notice.text} {generate_text(2, 30)}"
            for notice in NOTICES
        ),
    )
    actual = [
        [(match.license, match.coverage) for match in row.matches] for row in rows
    ]
    assert actual == [[(notice.license, 1.0)] for notice in NOTICES]


def test_reports_coverage_and_offsets_for_edited_notice(spark):
    original = max((n.text for n in NOTICES if n.license == "BSD-3-Clause"), key=len)
    edited = original.replace("the copyright holder", "Société Exemple").replace(
        " ", "\n * "
    )
    [[match]] = [row.matches for row in scan(spark, f"é {edited} Thanks")]
    assert (match.license, match.start, match.end) == (
        "BSD-3-Clause",
        2,
        len(edited) + 1,
    )
    assert 0.9 < match.coverage < 1


def test_reports_all_notices_and_most_restrictive_terms(spark):
    mit = "Licensed under the MIT License. "
    mixed, repeated, separated = scan(
        spark,
        f"{mit}Licensed under the GNU General Public License, version 2.",
        mit * 5_000,
        f"{mit}{generate_text(1, 99)}{mit}",
    )
    assert ([match.license for match in mixed.matches], mixed.terms) == (
        ["GPL-2.0", "MIT"],
        "copyleft",
    )
    assert (len(repeated.matches), len(separated.matches)) == (5_000, 2)


def test_partial_notices_do_not_suppress_full_matches(spark):
    rng = random.Random(1)
    notice = "all rights reserved"
    parts = [notice, "all rights", "rights reserved", "all", "reserved"]
    texts = [" and ".join(rng.choices(parts, k=12)) for _ in range(300)]
    for text, row in zip(texts, scan(spark, *texts), strict=True):
        for occurrence in re.finditer(notice, text):
            assert any(
                m.start < occurrence.end() and occurrence.start() < m.end
                for m in row.matches
            ), text


def test_detects_edited_notice_preceding_exact_notice(spark):
    original = next(notice.text for notice in NOTICES if notice.license == "ISC")
    edited = original.replace("with or without fee", "freely")
    [row] = scan(spark, f"{edited} {original}")
    actual = [(match.start, match.coverage == 1) for match in row.matches]
    assert actual == [(len(edited) + 1, True), (0, False)]


def test_scattered_words_and_unknown_licenses_match_nothing(spark):
    texts = [
        "All seats have rights, and some are reserved.",
        "Released under the Example Public License, Version 2.0.",
        "She studied at MIT under the best, and has a license.",
        None,
    ]
    assert [(row.matches, row.terms) for row in scan(spark, *texts)] == [([], None)] * 4
