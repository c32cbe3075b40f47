"""Tests for PII detection beyond the core types. All numbers, addresses and keys are synthetic."""

import random

import pytest

from starhouse.llm import pii
from tests.compare import rows_of
from tests.llm import plain
from tests.llm.samples import documents

KEY = "0123456789abcdef0123456789abcdef"
MASKING_CASES = {
    "Pay GB82 WEST 1234 5698 7654 32 now": "Pay [IBAN] now",
    "Pay GB82WEST12345698765432.": "Pay [IBAN].",
    "Pay BE68 5390 0754 7034 2024 EUR": "Pay [IBAN] 2024 EUR",
    "Pay BE68 5390 0754 7034 BE68 5390 0754 7034": "Pay [IBAN] [IBAN]",
    "Pay MT84 MALT 0110 0001 2345 MTLC AST0 01S": "Pay [IBAN]",
    "Amex 3782 822463 10005": "Amex [OTHER_CARD]",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "call 202-555-0143": "call [LOCAL_PHONE]",
    "+1 (202) 555-0143 4111111111111111": "[OTHER_PHONE] [OTHER_CARD]",
    "192.0.2.4 4111 1111 1111 1111": "[IP] [OTHER_CARD]",
    "192.0.2.4 4111111111111111003": "[IP] [CARD]",
    "from 2001:db8::8a2e:370:7334.": "from [IPV6].",
    f'token = "{KEY}"': 'token = "[SECRET]"',
    "\N{PERFORMING ARTS} 192.0.2.1@example.com!": "\N{PERFORMING ARTS} [EMAIL]!",
    "version 1.2.3.4": "version [IP]",
}
NON_PII_TEXTS = [
    None,
    "",
    "Pay GB83 WEST 1234 5698 7654 32 now",
    "4111 1111 1111 1112",
    "part 123-45-6789",
    "SSN: 666-45-6789",
    "scores 202-555-0143",
    f"commit {KEY}",
    "at 12:30:45 on 2024-01-02",
]


def test_masks_pii_and_preserves_other_text(spark):
    masked = pii.mask_pii(documents(spark, [*MASKING_CASES, *NON_PII_TEXTS]))
    assert [text for _, text in rows_of(masked)] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [f"{word} 4111111111111111" for word in ("Visa", "about", "Invoice")]
    scores = rows_of(pii.find_pii(documents(spark, texts)).select("spans.score"))
    assert scores == [([1.0],), ([0.85],), ([0.6],)]


def test_guarded_patterns_match_reference_patterns(spark):
    rng = random.Random(3)
    parts = [
        *"a1.@+- (_é",
        "25",
        "999.",
        "1.2.",
        "4111111111111111",
        "x@y.z",
        "+1234",
        " order ",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(4_000)]
    for doc_id, spans in rows_of(
        pii.find_pii(documents(spark, texts), pii.RECOGNIZERS[:4])
    ):
        assert [tuple(span.values())[:3] for span in spans] == plain.find_core_pii(
            texts[doc_id]
        )


@pytest.mark.parametrize("unit", ["a", "1", "1-", "a@", "a.", "+1(", "abcd:"])
def test_long_near_matches_do_not_cause_catastrophic_backtracking(spark, unit):
    assert rows_of(pii.find_pii(documents(spark, [unit * 200_000 + " @ 1"]))) == [
        (0, [])
    ]
