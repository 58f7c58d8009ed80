"""Sentence and word tokenization that is robust to obfuscation with spacing and punctuation."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, count

import numpy as np

from feedwarden.llm.words import Words, split_words

# Words and sentences longer than these limits are split.
MAX_WORD_LENGTH = 24
MAX_SENTENCE_LENGTH = 24

_WORD = re.compile(rf"[^\W_]{{1,{MAX_WORD_LENGTH}}}")
_LETTER = rb"(?:[A-Za-z]|[\xc3-\xdf][\x80-\xbf])"
_SPACED_OUT = re.compile(rb" %b(?: %b){3,}(?![\w\x80-\xff])" % (_LETTER, _LETTER))


def split_tokens(texts: Sequence[bytes]) -> Words:
    """Split on whitespace, joining "s p a c e d" letters and ending each line with a "." token."""
    terminated_texts = (b" " + text.replace(b"\n", b" . ") + b" ." for text in texts)
    return split_words(
        [_SPACED_OUT.sub(_join_spaced_letters, text) for text in terminated_texts]
    )


class TokenWords:
    """A mapping from tokens to their normalised words.

    A token's main word is the token with punctuation removed. Any punctuation-separated parts also
    count as its words. `of_token` and `main_word` hold indices into the distinct `words`.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        word_to_id = defaultdict(count().__next__)
        self.of_token = [
            [word_to_id[word] for word in _words(token)] for token in tokens
        ]
        self.words = list(word_to_id)
        self.main_word = np.array([word_ids[0] for word_ids in self.of_token], np.int32)
        self.closes_sentence = np.array([token[-1] in b".!?" for token in tokens], bool)

    def token_sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over the words of each token."""
        token_indices = np.repeat(
            np.arange(len(self.of_token)), [*map(len, self.of_token)]
        )
        values = word_values[np.fromiter(chain.from_iterable(self.of_token), int)]
        return np.bincount(token_indices, values, len(self.of_token)).astype(np.float32)


class Sentences:
    """Sentence boundaries in `split_tokens` output. `first` indexes each text's first sentence."""

    def __init__(
        self,
        word_ids: np.ndarray,
        is_sentence_end: np.ndarray,
        text_offsets: np.ndarray,
    ) -> None:
        """`word_ids` holds one id per token; tokens with the same main word share an id."""
        positions = np.arange(len(is_sentence_end))
        start_positions = np.maximum.accumulate(
            np.where(np.roll(is_sentence_end, 1), positions, 0)
        )
        offset_in_sentence = (
            (positions - start_positions) % MAX_SENTENCE_LENGTH
        ).astype(np.uint8)
        self.starts = np.flatnonzero(offset_in_sentence == 0)
        self.ends = np.append(self.starts[1:], len(is_sentence_end))
        self.first = np.searchsorted(self.starts, text_offsets[:-1])
        self.per_text = np.diff(self.first, append=len(self.starts))
        self.is_first_use = np.ones(len(is_sentence_end), bool)
        for lag in range(1, MAX_SENTENCE_LENGTH):
            self.is_first_use[lag:] &= (word_ids[lag:] != word_ids[:-lag]) | (
                offset_in_sentence[lag:] < lag
            )

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values` within each sentence, counting repeated words once."""
        return np.add.reduceat(
            token_values * self.is_first_use, self.starts, dtype=float
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-valued sentence, taking the first on ties."""
        max_values = np.repeat(np.maximum.reduceat(values, self.first), self.per_text)
        max_indices = np.flatnonzero(values == max_values)
        return max_indices[np.searchsorted(max_indices, self.first)]


def _join_spaced_letters(run: re.Match[bytes]) -> bytes:
    return b" " + run[0].replace(b" ", b"")


def _words(token: bytes) -> list[str]:
    parts = _WORD.findall(
        unicodedata.normalize("NFKC", token.decode(errors="replace")).lower()
    )
    if len(parts) < 2:
        return parts or [""]
    return list(dict.fromkeys(_WORD.findall("".join(parts)) + parts))
