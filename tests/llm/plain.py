"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import re
from collections.abc import Iterable

import xxhash


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned SimHash fingerprint by a per-bit majority vote over shingle hashes."""
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(" ".join(tokens[i : i + shingle_size]), seed=42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def connected_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, int]:
    """Map each fingerprint to the smallest in its component, using pairwise Hamming distances."""
    unvisited, component_ids = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                f
                for f in unvisited
                if ((f ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        component_ids |= dict.fromkeys(members, min(members))
    return component_ids


def find_core_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for emails, IPs, cards and phones, using unguarded regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(d * (1 + n % 2)) for n, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(float, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on bin count. Items too long to share a bin count as a full bin."""

    def effective_volume(min_length: int) -> int:
        return sum(
            capacity if n > capacity - min_length else n
            for n in lengths
            if n >= min_length
        )

    return max(
        -(-effective_volume(min_length) // capacity)
        for min_length in range(capacity // 2 + 1)
    )
