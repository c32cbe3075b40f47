"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.ragged import RaggedArray, lengths_to_offsets, ranges

# Both separator sets are ASCII, so multi-byte UTF-8 characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class WordBatch(NamedTuple):
    """All words of a batch in order. Text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets into ``source``, which holds the bytes of the batch.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    source: RaggedArray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, word_idx, "right") - 1

    def windows(self, size: int) -> tuple[RaggedArray, np.ndarray]:
        """Return the first word index (grouped by text) and the length of each sliding window.

        Windows span ``size`` words. A text with fewer words has one shorter window, and a text with
        no words has none.
        """
        lengths = np.minimum(self.counts, size)
        n_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return RaggedArray(
            ranges(self.offsets[:-1], n_windows), lengths_to_offsets(n_windows)
        ), np.repeat(lengths, n_windows)

    def character_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end code point offsets within their texts."""
        continuations = np.flatnonzero((self.source.values & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_starts = to_char_offsets(self.source.offsets[self.text_of(start)])
        return (
            to_char_offsets(self.starts[start]) - text_starts,
            to_char_offsets(self.ends[end - 1]) - text_starts,
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> WordBatch:
    """Split texts into non-empty words on ``separators``, lowercasing ASCII if ``lower`` is set."""
    source = RaggedArray.of_bytes(pc.ascii_lower(texts) if lower else texts)
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(source.values.tobytes().translate(is_word_byte), bool)

    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[source.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    offsets = pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32))
    values = pa.StringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(source.values[in_word])
    )
    return WordBatch(
        values, np.searchsorted(starts, source.offsets), starts, ends, source
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
