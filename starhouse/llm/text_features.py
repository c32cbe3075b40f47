"""Term frequency vectors that capture both the vocabulary and the structure of a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from starhouse.llm.ragged import RaggedArray, offsets_to_row_indices
from starhouse.llm.words import WordBatch, split_words

_WORD_BUCKETS = 512
_SIZE_BUCKETS = 16

# Class 0 is implicit: lowercase letters, non-ASCII letters and anything else not listed here.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "#*$%&|<>=_~^@",
)
_N_CHAR_CLASS_TRIGRAMS = (len(_CHAR_CLASSES) + 1) ** 3

N_TERMS = _WORD_BUCKETS + _N_CHAR_CLASS_TRIGRAMS + 2 * _SIZE_BUCKETS


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative term frequencies, with one row per text.

    There are four feature blocks: hashed words, character class trigrams, the distance from each
    word bigram to its previous occurrence, and the text length as a single down-weighted term.
    """
    n_texts, words = len(texts), split_words(texts)
    text_idx = offsets_to_row_indices(words.offsets)
    hashes = _hash_words(words)
    blocks = [
        _sqrt_relative_frequencies(
            text_idx, hashes % _WORD_BUCKETS, n_texts, _WORD_BUCKETS
        ),
        _sqrt_relative_frequencies(
            *_extract_char_class_trigrams(texts), n_texts, _N_CHAR_CLASS_TRIGRAMS
        ),
        _sqrt_relative_frequencies(
            *_repeat_distances(text_idx, hashes), n_texts, _SIZE_BUCKETS
        ),
        _sqrt_relative_frequencies(
            np.arange(n_texts), _size_bucket(words.counts), n_texts, _SIZE_BUCKETS
        )
        / 8,
    ]
    return np.hstack(blocks)


def _sqrt_relative_frequencies(
    text_idx: np.ndarray, terms: np.ndarray, n_texts: int, n_terms: int
) -> np.ndarray:
    counts = np.bincount(text_idx * n_terms + terms, minlength=n_texts * n_terms)
    counts = counts.reshape(n_texts, n_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_words(words: WordBatch) -> np.ndarray:
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, vocab), np.int64)[
        encoded.indices.to_numpy()
    ]


def _extract_char_class_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    byte_to_class = np.zeros(256, np.int16)
    for class_id, characters in enumerate(_CHAR_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = RaggedArray.of_bytes(texts)
    classes = byte_to_class[data]
    text_idx = offsets_to_row_indices(offsets)
    base = len(_CHAR_CLASSES) + 1
    trigrams = (classes[:-2] * base + classes[1:-1]) * base + classes[2:]
    same_text = text_idx[:-2] == text_idx[2:]
    return text_idx[2:][same_text], trigrams[same_text]


def _repeat_distances(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word bigram's text index and the bucketed distance to its previous occurrence."""
    same_text = text_idx[:-1] == text_idx[1:]
    text_idx = text_idx[1:][same_text]
    bigrams = ((hashes[:-1] << 32) | hashes[1:])[same_text]
    order = np.argsort(bigrams, kind="stable")
    text_idx = text_idx[order]
    bigrams = bigrams[order]
    distances = np.zeros(len(order), np.int64)
    distances[1:] = np.diff(order) * (
        (bigrams[1:] == bigrams[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    return text_idx, _size_bucket(distances)


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    """Bucket sizes by bit length, capped at the last bucket."""
    return np.minimum(np.frexp(sizes)[1], _SIZE_BUCKETS - 1)
