"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

The symbols of many words are stored in one flat array and merged in vectorized NumPy passes.
"""

import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.word_splitter import CHAR_TO_BYTE, WordSplitter, split_chunks
from feedwarden.llm.words import WordCache, to_list
from feedwarden.llm.workers import map_texts, prepare_workers

ID_TYPE = np.dtype("<i4")

# Sentinel bytes that never occur in UTF-8, and the characters "surrogateescape" encodes as them.
_END_BYTE, _END = 0xFF, "\udcff"
_SPECIAL_BYTE, _SPECIAL = 0xFE, "\udcfe"
_FILTER_MASK = (1 << 19) - 1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(text: Column, vocabulary: "Vocabulary") -> Column:
    """Encode text as token ids without truncation. Null or empty text gives an empty array.

    Special tokens are not added, but any that appear in the text are mapped to their ids. This is
    a column expression, so duplicate rows, other columns and empty tables need no special handling.
    """

    def encode_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        return map(Encoder(vocabulary).encode, batches)

    return map_texts(text, encode_batches, "array<int>")


def decode(ids: Column, vocabulary: "Vocabulary") -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.decode(id_lists), pa.string())

    prepare_workers(SparkSession.active())
    return F.arrow_udf(decode_batch, "string")(ids)


class MergeTable:
    """A vocabulary's ranked BPE merges, indexed by sorted pair keys."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], end: int
    ) -> None:
        """`end` is the end-of-word sentinel and must be greater than every token id."""
        self.end = end
        self._no_rank = len(merges)
        self._merged = np.array([ids[left + right] for left, right in merges], ID_TYPE)
        keys = [ids[left] * (end + 1) + ids[right] for left, right in merges]
        keys = np.array([*keys, (end + 1) ** 2], np.int64)
        self._rank_of_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._rank_of_key]
        self._maybe_ranked = np.zeros(_FILTER_MASK + 1, bool)
        self._maybe_ranked[keys & _FILTER_MASK] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (self.end + 1) + right
        ranks = np.full(len(keys), self._no_rank, np.int32)
        candidates = np.flatnonzero(self._maybe_ranked[keys & _FILTER_MASK])
        keys = keys[candidates]
        idx = np.searchsorted(self._keys, keys)
        ranks[candidates] = np.where(
            self._keys[idx] == keys, self._rank_of_key[idx], self._no_rank
        )
        return ranks

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a flat symbol array in which each word is terminated by `end`.

        Each pass merges the lowest-ranked pair in every word and moves words with no remaining
        merges to the result.
        """
        symbols = symbols.copy()
        result = np.full(len(symbols), -1, ID_TYPE)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_ends = np.flatnonzero(symbols == self.end) + 1
            lengths = np.diff(word_ends, prepend=0)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_ends - lengths), lengths
            )
            is_active = min_ranks != self._no_rank
            finished_idx = np.flatnonzero(~is_active)
            result[positions[finished_idx]] = symbols[finished_idx]

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_idx] = self._merged[ranks[pair_idx]]
            ranks[pair_idx] = -1
            is_active[pair_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            ranks[merged_idx] = self._ranks(
                symbols[merged_idx], symbols[merged_idx + 1]
            )
            ranks[merged_idx - 1] = self._ranks(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        return result[result >= 0]


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting at the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    return pair_idx[(pair_idx - run_starts) & 1 == 0]


class Vocabulary:
    """A byte-level BPE vocabulary from `tokenizers` JSON, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = model["vocab"] | self._special_ids
        self.size = max(ids.values()) + 1
        self.lossless = spec["decoder"] is not None and spec["normalizer"] is None

        self._splitter = WordSplitter(spec)
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(ids, merges, end=self.size)
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_id = np.array([ids[char] for char in alphabet], ID_TYPE)
        self._final_id = np.array([ids[char + suffix] for char in alphabet], ID_TYPE)
        self._inner_id[_END_BYTE] = self._merges.end

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._joint = b"" if spec["decoder"] else b" "
        token_bytes = [b""] * self.size
        for token, token_id in ids.items():
            is_byte_level = spec["decoder"] and token not in self._special_ids
            token_bytes[token_id] = (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a file from `folder` (default ``$TOKENIZER_DIR``). Only the driver needs access."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))

    def encode_chunks(self, chunks: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 chunk as token ids. `Encoder` is a faster, cached equivalent."""
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        words = self._splitter.split(texts)
        special_ids = []
        if self._special.search(" ".join(texts)):
            for i, text in enumerate(texts):
                if len(parts := self._special.split(text)) > 1:
                    special_ids += map(self._special_ids.get, parts[1::2])
                    segments = self._splitter.split(parts[::2])
                    words[i] = [
                        word for segment in segments for word in (*segment, _SPECIAL)
                    ][:-1]

        encoded = _END.join([*chain.from_iterable(words), ""]).encode(
            errors="surrogateescape"
        )
        byte_values = np.frombuffer(encoded, np.uint8)
        symbols = self._inner_id.take(byte_values)
        last_byte_idx = np.flatnonzero(byte_values == _END_BYTE) - 1
        symbols[last_byte_idx] = self._final_id[byte_values[last_byte_idx]]
        symbols[byte_values == _SPECIAL_BYTE] = special_ids

        merged = self._merges.apply(symbols)
        is_end = merged == self._merges.end
        word_offsets = np.append(
            0, np.flatnonzero(is_end) - np.arange(len(last_byte_idx))
        )
        chunk_offsets = word_offsets[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(chunk_offsets, merged[~is_end])

    def decode(
        self, id_lists: pa.ListArray, added_tokens: Sequence[str] = ()
    ) -> list[str]:
        """Decode each list of ids to text. `added_tokens` are assigned ids starting at `size`."""
        token_bytes = pa.concat_arrays(
            [self._spellings, pa.array(added_tokens, pa.large_binary())]
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        unknown_idx = np.flatnonzero((ids < 0) | (ids >= len(token_bytes)))
        tokens = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown_idx, offsets),
            token_bytes.take(np.delete(ids, unknown_idx)),
        )
        texts = pc.binary_join(tokens, pa.scalar(self._joint, pa.large_binary()))
        return [text.decode(errors="replace") for text in to_list(texts)]


class Encoder:
    """Per-task encoder that caches the token ids of each distinct space-separated chunk."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._cache = WordCache(vocabulary.encode_chunks)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids."""
        chunks = split_chunks(texts)
        ids = self._cache.lookup(chunks.values)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.borders), ids.values)


def _check_supported(spec: Mapping) -> None:
    model = spec["model"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(token[flag] for flag in _UNSUPPORTED_FLAGS):
            unsupported.append(token["content"])
    if unsupported:
        raise ValueError(f"Unsupported in a vocabulary: {', '.join(unsupported)}")
