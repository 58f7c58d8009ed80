"""Tests that sequence packing places every token exactly once using the sum-of-squares rule."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from feedwarden.llm import packing
from feedwarden.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from feedwarden.llm.queries import BYTE_VOCABULARY, packed_pieces
from tests.helpers import collect_rows
from tests.llm.odd_corpus import (
    make_documents_df,
    load_reference_tokenizer,
    read_texts_by_id,
)


def packed_window_sizes(sizes, capacity, least_gap):
    pieces = (Piece(n, size, 0, np.zeros(size)) for n, size in enumerate(sizes))
    windows = SumOfSquaresPacker(capacity, least_gap).pack(pieces)
    return sorted(sum(len(piece.ids) for piece in window) for window in windows)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, corpus):
    reference = load_reference_tokenizer(BYTE_VOCABULARY)
    texts = read_texts_by_id(corpus)
    ids = {
        n: [*reference.encode(text, add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }
    pieces = packed_pieces(spark, corpus).collect()

    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.length > 0 and piece.ids_crc32 == zlib.crc32(token_ids)
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_offsets[piece.sequence_id] <= 1024 - piece.length
        )
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert sum(sequence_offsets.values()) >= 0.99 * 1024 * (len(sequence_offsets) - 1)


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimises_sum_of_squares(seed):
    sizes, levels = Random(seed).choices(range(1, 13), k=200), []
    for size in sizes:
        candidates = [
            [*levels[:n], *levels[n + 1 :], level + size]
            for n, level in enumerate(levels)
        ]
        levels = min(
            (
                candidate
                for candidate in [*candidates, [*levels, size]]
                if candidate[-1] <= 12
            ),
            key=lambda candidate: (
                sum(n * n for h, n in Counter(candidate).items() if h < 12),
                -candidate[-1],
            ),
        )
    assert packed_window_sizes(sizes, 12, least_gap=12) == sorted(levels)


def test_documents_too_large_to_pair_are_split_to_fill_gaps(monkeypatch):
    monkeypatch.setattr(packing, "_MOST_OPEN_WINDOWS", 49)
    assert packed_window_sizes([60] * 100, 100, least_gap=1) == [100] * 60


def test_handles_duplicate_rows_empty_documents_and_padding(spark, vocabulary):
    docs_df = make_documents_df(
        spark, (None, "a b"), (1, None), (1, None), (2, "a b c d e")
    ).coalesce(1)
    packed_df = pack_documents(docs_df, vocabulary, max_tokens=7, end_id=9, least_gap=7)
    assert sorted(collect_rows(packed_df, "n_tokens", "padding", "pieces.doc_id")) == [
        (5, 2, [None, 1, 1]),
        (6, 1, [2]),
    ]
    packed_nulls_df = pack_documents(docs_df.filter("doc_id = 1"), vocabulary, end_id=9)
    assert collect_rows(packed_nulls_df, "token_ids", "padding") == [
        (np.array([9, 9], "<u4").tobytes(), 0)
    ]
