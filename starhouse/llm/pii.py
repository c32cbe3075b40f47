"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a checksum or range check validates them, and context words adjust
their scores. Every pattern runs in linear time, so no input can stall a task. No shuffle is
required.
"""

from __future__ import annotations

import ipaddress
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from starhouse.llm.batches import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words suggesting that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build commit checksum invoice isbn order release serial sku tracking version"
)

# Country codes grouped by the length of their international bank account numbers (IBANs).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_IBAN_LENGTHS = {
    code: length
    for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
    for code in codes.split()
}
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start bigint, end bigint, score double>>"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one ``kind`` of PII.

    Matches are leftmost and non-overlapping. A match that fails the ``confirms`` validator is
    dropped, unless it extended into the next word and the prefix returned by ``shortened`` is
    valid. ``trigger`` is a cheap prefilter pattern that every match contains. A ``fallback``
    recognizer reports only spans that earlier recognizers have not fully covered.
    """

    kind: str
    pattern: str
    score: float
    context_words: str
    confirms: Callable[[str], bool] = bool
    trigger: str = "[0-9]"
    fallback: bool = False
    shortened: Callable[[str], str] | None = None

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each validated match."""
        search = regex.compile(self.pattern).search
        end = 0
        while end < len(text) and (match := search(text, end)):
            start = match.start()
            valid_match = self._confirmed(match[0])
            end = start + max(len(valid_match or match[0]), 1)
            if valid_match:
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _confirmed(self, candidate: str) -> str:
        variants = (
            [candidate, self.shortened(candidate)] if self.shortened else [candidate]
        )
        return next(filter(self.confirms, variants), "")

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        nearby_words = set(regex.findall("[a-z]+", f"{before} {after}".lower()))
        bonus = CONTEXT_BONUS * bool(
            nearby_words.intersection(self.context_words.split())
        )
        penalty = CONTEXT_PENALTY * bool(
            nearby_words.intersection(NON_PII_CONTEXT_WORDS.split())
        )
        return round(min(self.score + bonus - penalty, 1.0), 2)


def _extract_digits(candidate: str) -> str:
    return regex.sub("[^0-9]", "", candidate)


def passes_luhn(candidate: str) -> bool:
    """Return whether a card number passes the Luhn checksum, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(_extract_digits(candidate))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Return whether an IBAN meets the minimum length and passes the mod-97 checksum."""
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _truncate_to_iban_length(candidate: str) -> str:
    """Drop four-character groups beyond the country's IBAN length; keep all if it is unknown."""
    length = _IBAN_LENGTHS.get(candidate[:2], len(candidate))
    return " ".join(candidate.split(" ")[: math.ceil(length / 4)])


def _is_card(candidate: str) -> bool:
    return 16 <= len(_extract_digits(candidate)) <= 19 and passes_luhn(candidate)


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        address = ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return not address.is_reserved and bool(_extract_digits(candidate))


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(candidate: str) -> bool:
    return (
        len(set(candidate)) >= 10
        and 2 <= len(_extract_digits(candidate)) <= len(candidate) - 2
    )


_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex payment"
_PHONE_CONTEXT_WORDS = "phone telephone tel call mobile cell fax"
_IP_CONTEXT_WORDS = "ip address host server client"
_SECRET_CONTEXT_WORDS = (
    "token key apikey secret password passwd bearer credential credentials"
)

# The first four have base scores high enough to be reported regardless of context.
RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchoring at a token start or the end of the previous match keeps the search linear.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email mail contact write",
        trigger="@",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.75, _IP_CONTEXT_WORDS, _is_ipv4
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.85, _CARD_CONTEXT_WORDS, _is_card),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, _is_phone
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.85,
        "iban account bank transfer",
        passes_mod_97,
        shortened=_truncate_to_iban_length,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        _is_ipv6,
        trigger=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn social security taxpayer",
        _is_social_security_number,
    ),
    # Fallbacks for 15-digit cards, and for card or phone numbers adjacent to another number.
    Recognizer(
        "other_card",
        r"\b(?:[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})\b",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
        fallback=True,
    ),
    Recognizer(
        "other_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
        0.6,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})\b",
        0.8,
        _SECRET_CONTEXT_WORDS,
        trigger="AKIA|_",
    ),
    Recognizer(
        "secret",
        r"\b[0-9A-Za-z_+-]{20,}+",
        0.3,
        _SECRET_CONTEXT_WORDS,
        _looks_random,
        fallback=True,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans ordered by recognizer and position.

    Spans of different kinds may overlap. Null or empty text yields an empty list, and long text is
    not truncated. Null IDs and duplicate rows are processed normally, extra columns are ignored,
    and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            [_find_spans(text, recognizers, min_score) for text in texts.to_pylist()]
        ]

    return docs.select(
        "doc_id", map_texts("text", scan_batch, _SPANS_SCHEMA)["spans"].alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder, and ``length_column``, if given, is set to the masked
    text's length. Rows without PII are unchanged, so null text stays null. No rows are dropped or
    merged, and extra columns are preserved regardless of their names.
    """

    def mask_batch(texts: pa.Array) -> list[list]:
        # Masking a number can make an adjacent one detectable, so modified texts get a second pass.
        first_pass = (
            _mask_text(text, recognizers, min_score) for text in texts.to_pylist()
        )
        return [
            [
                text and (_mask_text(text, recognizers, min_score) or text)
                for text in first_pass
            ]
        ]

    masked = map_texts("text", mask_batch, "text string")["text"].alias("masked")
    doc = col("doc").withField("text", coalesce("masked", "doc.text"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        doc = doc.withField(length_column, coalesce(length, col("doc")[length_column]))
    return (
        docs.select(struct("*").alias("doc"), masked)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    triggers = {recognizer.trigger for recognizer in recognizers}
    matched_triggers = {trigger for trigger in triggers if regex.search(trigger, text)}
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in (
            recognizer.find(text) if recognizer.trigger in matched_triggers else ()
        ):
            is_redundant = recognizer.fallback and all(covered[span.start : span.end])
            if span.score >= min_score and not is_redundant:
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _mask_text(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> str | None:
    """Return the masked text, or ``None`` if it has no PII, to avoid serializing unchanged text."""
    parts, cursor = [], 0
    for span in sorted(
        _find_spans(text, recognizers, min_score), key=lambda s: (s.start, -s.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
