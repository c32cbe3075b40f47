"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest increasing subsequence
    of anchors is extended over adjacent matches, and each remaining gap is aligned the same way.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(text, text_range, template, template_range)
        )
        if not anchors:
            continue
        i, j = text_range.start, template_range.start
        for anchor_idx, (end_i, end_j) in enumerate(
            [*anchors, (text_range.stop, template_range.stop)]
        ):
            follows_anchor = anchor_idx > 0
            precedes_anchor = anchor_idx < len(anchors)
            next_start = end_i + 1, end_j + 1
            while follows_anchor and i < end_i and j < end_j and text[i] == template[j]:
                pairs.append((i, j))
                i, j = i + 1, j + 1
            while precedes_anchor and i < end_i and j < end_j:
                if text[end_i - 1] != template[end_j - 1]:
                    break
                end_i, end_j = end_i - 1, end_j - 1
                pairs.append((end_i, end_j))
            if i < end_i and j < end_j:
                gaps.append((range(i, end_i), range(j, end_j)))
            i, j = next_start
        pairs += anchors
    return sorted(pairs)


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return a longest subsequence of the sorted pairs whose second elements strictly increase."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable],
    text_range: range,
    template: Sequence[Hashable],
    template_range: range,
) -> list[Pair]:
    """Return the index pairs of words that occur exactly once in each range.

    If there are none, as when the text contains the template twice, fall back to the first
    occurrences of the least frequent shared words.
    """
    text_index = _index_word_positions(text, text_range)
    template_index = _index_word_positions(template, template_range)
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    min_count = min((len(left) + len(right) for left, right in shared), default=0)
    return [
        (left[0], right[0])
        for left, right in shared
        if len(left) + len(right) == min_count
    ]


def _index_word_positions(
    words: Sequence[Hashable], indices: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in indices:
        positions[words[i]].append(i)
    return positions
