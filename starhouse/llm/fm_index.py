"""An FM-index over one shard of integer symbols (Ferragina and Manzini, 2000).

All query methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from starhouse.llm.ragged import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence that supports rank queries in one step per symbol bit.

    Uses the wavelet matrix layout, in which all nodes of a level share one bit vector.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols & (1 << bit)) != 0
            left = np.compress(~is_set, symbols)
            right = np.compress(is_set, symbols)
            self._levels.append((bit, BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, bit_vector, n_zeros in self._levels:
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                symbols & (1 << bit), n_zeros + ones_before, positions - ones_before
            )
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bit_vector, n_zeros in self._levels:
            is_set = bit_vector.get(positions)
            ones_before = bit_vector.rank(positions)
            symbols = 2 * symbols + is_set
            positions = np.where(is_set, n_zeros + ones_before, positions - ones_before)
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """A phrase index over a sequence of positive symbols. A *row* is a suffix array index."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._first_row = lengths_to_offsets(np.bincount(text))
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        A phrase is ``symbols[start:start + length]``. Symbols missing from the indexed sequence
        must be encoded as -1. Most phrases contain one and are rejected without any rank query.
        """
        missing_before = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(
            missing_before[starts] == missing_before[starts + lengths]
        )
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1, active] = self._first_row[-1]
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            bounds[:, active] = self._first_row[next_symbols] + self._preceding.rank(
                next_symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_row[symbols] + ranks
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = text
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
