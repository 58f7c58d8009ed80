"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

_WORDS_PER_STEP = 512
_GAP_BITS = 4
_FILTER_BITS = 20
# Fibonacci hashing constant: an odd multiplier (2**64 / golden ratio) that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared, possibly non-contiguous subsequences of `length` characters.

    An occurrence may skip up to `most_gaps` characters, and each skip multiplies its weight by
    `decay`, so an insertion weakens a match without eliminating it. Start and end markers count as
    characters. The kernel value is the cosine similarity of two words' subsequence weights, raised
    to the power `degree`.
    """

    length: int = 4
    most_gaps: int = 3
    decay: float = 0.7
    degree: int = 2

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse, L2-normalized vectors of hashed subsequences, batched by word length.

        Each batch holds the word indexes, then the row, key and value of every non-zero entry.
        """
        indexes_by_length = defaultdict(list)
        for index, word in enumerate(words):
            if len(word) + 2 >= self.length:
                indexes_by_length[len(word)].append(index)
        for indexes in indexes_by_length.values():
            for start in range(0, len(indexes), _WORDS_PER_STEP):
                batch = indexes[start : start + _WORDS_PER_STEP]
                delimited = "^" + "$^".join(map(words.__getitem__, batch)) + "$"
                code_points = np.frombuffer(
                    delimited.encode("utf-32-le"), "<u4"
                ).reshape(len(batch), -1)
                yield np.array(batch), *self._unit_vectors(
                    code_points.astype(np.uint64)
                )

    def _unit_vectors(
        self, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions, gaps = _enumerate_subsequences(
            chars.shape[1], self.length, self.most_gaps
        )
        keys = np.zeros((len(chars), len(gaps)), np.uint64) + gaps
        for char_idx in positions:
            chars = chars * _HASH_MULTIPLIER
            keys += (chars << _GAP_BITS).take(char_idx, axis=1)
        keys.sort(axis=1)
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = decays[keys.view(np.int64).ravel() & (1 << _GAP_BITS) - 1]
        keys >>= _GAP_BITS

        is_run_end = np.ones(keys.shape, bool)
        is_run_end[:, :-1] = keys[:, :-1] != keys[:, 1:]
        run_ends = np.flatnonzero(is_run_end)
        values = np.diff(np.cumsum(weights)[run_ends], prepend=0)
        rows = np.repeat(np.arange(len(keys)), is_run_end.sum(axis=1))
        values /= np.sqrt(np.bincount(rows, values * values))[rows]
        return rows, keys.view(np.int64).ravel()[run_ends], values


@cache
def _enumerate_subsequences(
    size: int, length: int, most_gaps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character positions (one column per subsequence) and gap counts for a word."""
    positions = np.array(
        [
            (first, *rest)
            for first in range(size)
            for rest in combinations(
                range(first + 1, size)[: length + most_gaps - 1], length - 1
            )
        ]
    ).T
    return positions, (positions[-1] - positions[0] + 1 - length).astype(np.uint64)


class Landmarks:
    """A small set of reference words to compare against, with an inverted index by subsequence."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = list(words), kernel
        entries = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        entries += [
            (indexes[rows], *rest)
            for indexes, rows, *rest in kernel.features(self.words)
        ]
        landmark_idx, keys, values = map(np.concatenate, zip(*entries))
        order = np.argsort(keys, kind="stable")
        self._owners = landmark_idx[order]
        self._values = values[order]
        self._keys, self._starts, self._sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[_filter_slots(keys)] = True

    def similarities(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indexes and their kernel matrix rows, skipping words with no subsequences."""
        n_landmarks = len(self.words)
        for indexes, rows, keys, values in self.kernel.features(words):
            candidate_idx = np.flatnonzero(self._maybe_known[_filter_slots(keys)])
            key_idx = np.searchsorted(self._keys[:-1], keys[candidate_idx])
            match_counts = np.where(
                self._keys[key_idx] == keys[candidate_idx], self._sizes[key_idx], 0
            )
            postings = np.repeat(
                self._starts[key_idx] - np.cumsum(match_counts) + match_counts,
                match_counts,
            )
            postings += np.arange(len(postings))
            flat_idx = (
                np.repeat(rows[candidate_idx] * n_landmarks, match_counts)
                + self._owners[postings]
            )
            products = (
                np.repeat(values[candidate_idx], match_counts) * self._values[postings]
            )
            cosines = np.bincount(
                flat_idx, products, len(indexes) * n_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield indexes, kernel_values.reshape(len(indexes), n_landmarks)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks."""
        result = np.zeros((len(words), len(self.words)), np.float32)
        for indexes, rows in self.similarities(words):
            result[indexes] = rows
        return result

    def combine(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` without materializing the full matrix."""
        result = np.zeros(len(words))
        for indexes, rows in self.similarities(words):
            result[indexes] = rows @ weights
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from kernel rows to features that approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.words).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return keys >> 64 - _GAP_BITS - _FILTER_BITS
