"""Store the words of a block of texts in one Arrow array, avoiding per-word Python objects."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"

_WORDS_PER_CALL = 16_384


class Words(NamedTuple):
    """Flattened words with per-text offsets: text `n` has ``values[borders[n]:borders[n + 1]]``."""

    values: pa.LargeBinaryArray
    borders: np.ndarray


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return the slices of `data` between consecutive offsets as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist()``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: Sequence[bytes]) -> Words:
    """Split each text into words on ASCII whitespace."""
    data = b" ".join([b"", *texts, b""])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (byte_values - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_whitespace[:-1] != is_whitespace[1:])
    starts, ends = boundaries[::2], boundaries[1::2]
    values = split_at_offsets(
        data.translate(None, ASCII_WHITESPACE), np.append(0, np.cumsum(ends - starts))
    )
    return Words(
        values, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    )


class WordCache:
    """Size-bounded cache for an expensive per-word function. Misses are computed in batches."""

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], capacity_bytes: int = 8 << 20
    ) -> None:
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute([])

    def lookup(self, words: pa.LargeBinaryArray) -> pa.Array:
        """Return the value for each word, computing any that are not cached."""
        n_cached = len(self._words)
        # Dictionary encoding numbers words by first occurrence, so cached words keep their indexes.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct_words = encoded.dictionary
        batch_starts = range(n_cached, len(distinct_words), _WORDS_PER_CALL)
        new_values = [
            self._compute(to_list(distinct_words.slice(start, _WORDS_PER_CALL)))
            for start in batch_starts
        ]
        values = pa.concat_arrays([self._values, *new_values])
        # Frequent words tend to appear early, so evict the newest entries first.
        self._words, self._values = distinct_words, values
        while (
            self._words.nbytes + self._values.nbytes > self._capacity_bytes
            and self._words
        ):
            n_retained = len(self._words) * 7 // 8
            self._words, self._values = distinct_words[:n_retained], values[:n_retained]
        return values.take(encoded.indices[n_cached:])
