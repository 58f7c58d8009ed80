"""Text normalization and pre-tokenization for byte-pair encoding (BPE)."""

import json
import re
from collections.abc import Mapping, Sequence
from itertools import compress, count

import numpy as np
import regex
from tokenizers import Tokenizer

from feedwarden.llm.words import Words, split_at_offsets

# Byte-level BPE alphabet: printable Latin-1 bytes map to themselves, the rest to code points 256+.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Pre-tokenization pattern for byte-level vocabularies that don't define their own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LATIN = "".join(map(chr, range(0x250)))
_NON_LATIN = re.compile(f"[^\0-{_LATIN[-1]}]")
_CHARACTER_CLASS = re.compile(r"\\p\{\w+\}|\\[sS]")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE = {"type": "Lowercase"}
# UTF-8 leading bytes that never start a whitespace character.
_IS_NON_SPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def split_chunks(texts: Sequence[bytes]) -> Words:
    """Split texts before each space followed by non-whitespace. No word spans such a boundary."""
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[space_idx] = _IS_NON_SPACE_BYTE.take(byte_values.take(space_idx + 1))
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Words(
        split_at_offsets(data, chunk_offsets),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class WordSplitter:
    """Applies the normalizer and pre-tokenizer configured in a vocabulary file.

    Latin text uses a regex fast path. Other scripts fall back to the `tokenizers` library, which is
    ten times slower, because their word boundaries depend on its version of the Unicode tables.
    """

    def __init__(self, spec: Mapping) -> None:
        normalizers = _get_steps(spec["normalizer"], "normalizers")
        if any(
            step not in ({"type": "NFC"}, _COLLAPSE_WHITESPACE, _LOWERCASE)
            for step in normalizers
        ):
            raise ValueError(f"Unsupported normaliser: {normalizers}")
        self._lowercase = _LOWERCASE in normalizers
        self._blanks = (
            _compile_latin_pattern(r"\s+")
            if _COLLAPSE_WHITESPACE in normalizers
            else None
        )
        self._words = _compile_latin_pattern(
            _get_word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps({**spec, **empty_vocab}))

    def split(self, texts: Sequence[str]) -> list[list[str]]:
        """Normalize each text and split it into words."""
        # A lone surrogate never occurs in valid text, so it is a safe delimiter.
        joined = "\ud800".join(texts)
        normalized = self._blanks.sub(" ", joined) if self._blanks else joined
        normalized = (normalized.lower() if self._lowercase else normalized).split(
            "\ud800"
        )[: len(texts)]
        words = list(map(self._words.findall, normalized))
        if _NON_LATIN.search("".join([*texts, *normalized])):
            for i in compress(
                count(), map(_NON_LATIN.search, map(str.__add__, texts, normalized))
            ):
                words[i] = self._split_by_library(texts[i])
        return words

    def _split_by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(CHAR_TO_BYTE.get, word)).decode() for word, _ in pre_tokens]


def _get_steps(component: Mapping | None, steps_key: str) -> list[Mapping]:
    return component.get(steps_key, [component]) if component else []


def _get_word_pattern(steps: Sequence[Mapping]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokeniser: {steps}")


def _compile_latin_pattern(pattern: str) -> re.Pattern[str]:
    """Compile `pattern` with the faster `re` module, expanding Unicode classes for Latin text."""

    def expand_class(match: re.Match[str]) -> str:
        return re.escape("".join(regex.findall(match[0], _LATIN)))

    parts = re.split(r"(\[[^]]+])", pattern)
    parts[1::2] = [_CHARACTER_CLASS.sub(expand_class, part) for part in parts[1::2]]
    parts[::2] = [
        _CHARACTER_CLASS.sub(lambda m: f"[{expand_class(m)}]", part)
        for part in parts[::2]
    ]
    return re.compile("".join(parts))
