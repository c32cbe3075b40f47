"""Vectorized byte-pair encoding (BPE) of a batch of pre-tokens, applying merges in rank order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starhouse.llm.ragged import RaggedArray, lengths_to_offsets, run_start_mask

_NO_MERGE = np.iinfo(np.int32).max
_STALE = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table: sorted pair keys, their ranks, and the merged symbol per rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> MergeTable:
        """Build a table from (left, right, merged) symbol ids in rank order."""
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        rank_by_symbol = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(merges)
        }
        # Merging all occurrences of a pair at once only matches merging them one by one if no
        # merge depends on the output of a later one.
        for rank, (*pair, _) in enumerate(merges):
            if any(rank_by_symbol.get(symbol, -1) >= rank for symbol in pair):
                raise ValueError(f"merge {rank} uses a symbol that a later merge makes")
        keys = _encode_pair_keys(left, right)
        order = np.argsort(keys)
        # Append a sentinel key to keep every binary search result in bounds.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        ranks = np.append(order, _NO_MERGE)
        return cls(keys, ranks.astype(np.int32), merged_ids)

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply all merges and return each sequence's final symbols. Sequences must be non-empty.

        Each pass merges all occurrences of the lowest-ranked pair in each sequence. Sequences with
        no mergeable pair are removed from the working arrays, so later passes are cheaper.
        """
        symbols = sequences.values.astype(np.int32)
        lengths = sequences.lengths
        row_ids = np.arange(len(lengths))
        ranks = np.full(len(symbols), _STALE, np.int32)
        finished = [(row_ids[:0], lengths[:0], symbols[:0])]
        while len(row_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            stale_positions = np.flatnonzero(ranks == _STALE)
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols[stale_positions + 1]
            )

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            finished.append((row_ids[is_done], lengths[is_done], symbols[~keep_mask]))

            merge_positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = _STALE
            keep_mask[merge_positions + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
            row_ids = row_ids[~is_done]
            lengths = lengths[~is_done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

        row_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        return RaggedArray(symbols, lengths_to_offsets(lengths)).take(
            np.argsort(row_ids, kind="stable")
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _encode_pair_keys(left, right)
        positions = np.searchsorted(self.keys, keys)
        return np.where(self.keys[positions] == keys, self.ranks[positions], _NO_MERGE)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a consecutive run, so "aaa" merges only its leftmost pair."""
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - index), index, 0)
    )
    return positions[(index - run_starts) % 2 == 0]
