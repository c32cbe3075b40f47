"""Token ids and token counts for a byte-level BPE vocabulary in the ``tokenizers`` file format.

The file is read once and broadcast, so executors do not need access to it. Results match the
``tokenizers`` library with ``add_special_tokens=False``: a special token's string inside a text is
encoded as that token, and no truncation or padding is applied.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import astuple
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from starhouse.llm.batches import MemoizedFunction, map_texts
from starhouse.llm.bpe import MergeTable
from starhouse.llm.corpus import clean_text
from starhouse.llm.ragged import RaggedArray, to_list_array, lengths_to_offsets
from starhouse.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048

_CACHE_BYTES = 16 << 20

# Pipeline of a tokenizer that lowercases and drops whitespace, so words encode independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Within printable Latin, all Unicode versions agree on composition, case and character classes.
_NON_LATIN_PATTERN = r"[^\x21-\x7E\x{A1}-\x{24F}]"


def get_default_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the default tokenizer in ``folder`` (``$TOKENIZER_DIR`` if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    No shuffle is required. Null and empty texts have zero bytes and tokens, and texts longer than
    ``limit`` tokens are flagged but not truncated. Null ids and duplicate rows are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    token_counts = map_texts(
        "text", lambda texts: [encoder(texts).lengths], "n_tokens bigint"
    )
    return docs.select(
        "doc_id",
        octet_length(clean_text("text")).cast("long").alias("n_bytes"),
        token_counts["n_tokens"].alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)


class Encoder:
    """Encodes a batch of texts as token ids inside a Spark task.

    If the tokenizer encodes words independently, each distinct word is encoded once and Latin words
    are pre-tokenized in bulk. All other input goes through the normalizer and pre-tokenizer defined
    in the tokenizer file.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_plain_bpe(model, added_tokens)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeTable.of([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self._merges = spark.sparkContext.broadcast(astuple(merges))
        alphabet = _byte_alphabet()
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._specials = [
            re.escape(s) for s in sorted(self._special_ids, key=len, reverse=True)
        ]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._special_ids))
        )
        self._memo = MemoizedFunction(self._encode_words, _CACHE_BYTES)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return self._encode_any(texts.to_pylist())
        words = split_words(texts, lower=False)
        token_ids = self._memo(words.values)
        word_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return RaggedArray(token_ids.flatten().to_numpy(), word_offsets[words.offsets])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        needs_fallback = pc.match_substring_regex(
            words, "|".join([_NON_LATIN_PATTERN, *self._specials])
        )
        latin_ids = self._encode_latin(
            words.filter(pc.invert(needs_fallback)).to_pylist()
        )
        fallback_ids = self._encode_any(words.filter(needs_fallback).to_pylist())
        order = np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable")
        token_ids = pa.concat_arrays(
            [to_list_array(*latin_ids), to_list_array(*fallback_ids)]
        )
        return token_ids.take(np.argsort(order, kind="stable"))

    def _encode_latin(self, words: list[str]) -> RaggedArray:
        joined_words = " ".join([*words, ""]).lower()
        matches = pa.array(
            regex.findall(f" |{_WORD_PATTERN}", joined_words), pa.string()
        )
        is_space = pc.equal(matches, " ")
        space_idx = np.flatnonzero(is_space.to_numpy(zero_copy_only=False))
        merged = self._merge(self._spell(matches.filter(pc.invert(is_space))))
        return RaggedArray(
            merged.values,
            merged.offsets[np.append(0, space_idx - np.arange(len(space_idx)))],
        )

    def _encode_any(self, texts: list[str]) -> RaggedArray:
        pieces_by_text = [list(self._pre_tokens(text)) for text in texts]
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        special_ids = {
            i: piece for i, piece in enumerate(pieces) if isinstance(piece, int)
        }
        piece_bytes = [
            b"?" if i in special_ids else piece for i, piece in enumerate(pieces)
        ]
        symbols = self._spell(pa.array(piece_bytes, pa.binary()))
        symbols.values[symbols.offsets[list(special_ids)]] = list(special_ids.values())
        merged = self._merge(symbols)
        return RaggedArray(
            merged.values,
            merged.offsets[lengths_to_offsets(list(map(len, pieces_by_text)))],
        )

    def _pre_tokens(self, text: str) -> Iterator[bytes | int]:
        """Yield the bytes of each pre-token, or the token id for a special token."""
        for part in (
            re.split(f"({'|'.join(self._specials)})", text)
            if self._specials
            else [text]
        ):
            if part in self._special_ids:
                yield self._special_ids[part]
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                yield pre_token.translate(self._byte_of).encode("latin-1")

    def _merge(self, symbols: RaggedArray) -> RaggedArray:
        return MergeTable(*self._merges.value).merge(symbols)

    def _spell(self, pre_tokens: pa.Array) -> RaggedArray:
        """Map bytes to symbol ids, using the end-of-word variant for each pre-token's last byte."""
        data, offsets = RaggedArray.of_bytes(pre_tokens)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return RaggedArray(symbols, offsets)


def _require_plain_bpe(model: dict, added_tokens: list[dict]) -> None:
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if model.get("type") != "BPE" or not model["vocab"].keys() >= set(_byte_alphabet()):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = {name for name in model_options if model.get(name)}
    unsupported |= {
        name for name in token_options for token in added_tokens if token.get(name)
    }
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Space and non-printable bytes map to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
