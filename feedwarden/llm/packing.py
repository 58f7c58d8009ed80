"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.bpe import ID_TYPE, Encoder, Vocabulary
from feedwarden.llm.corpus import select_doc_columns
from feedwarden.llm.workers import (
    ddl_to_arrow_schema,
    iter_blocks,
    prepare_workers,
    iter_text_blocks,
    encode_utf8,
)

_MOST_OPEN_WINDOWS = 4096
_SEQUENCE_SCHEMA = """token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece, copying the ids so the original array can be freed."""
        return self._replace(start=self.start + begin, ids=self.ids[begin:end].copy())


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_tokens: int = 1024,
    end_id: int = 0,
    least_gap: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `max_tokens` tokens.

    Return one row per sequence: `sequence_id`, `token_ids`, `pieces`, `n_tokens` and `padding`.
    `token_ids` holds little-endian 32-bit ids, and `pieces` maps them to their source documents.
    `padding` is `max_tokens - n_tokens`, or zero if `n_tokens` is a power of two.

    `end_id` is appended to each document, so null and empty texts take one token. Duplicate rows
    are each packed, and long texts span multiple sequences. Other columns are ignored, and empty
    input produces empty output.

    Each partition is packed independently, without a shuffle, and is sorted by document id so that
    task retries are deterministic. For `least_gap`, see `SumOfSquaresPacker`.
    """
    prepare_workers(docs.sparkSession)
    schema = ddl_to_arrow_schema(_SEQUENCE_SCHEMA)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = Encoder(vocabulary)
        end = np.array([end_id], ID_TYPE)
        for batch in batches:
            encoded = (
                ids
                for texts in iter_text_blocks([batch["text"]])
                for ids in encoder.encode(texts)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids.values.to_numpy(), end]),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SumOfSquaresPacker(max_tokens, least_gap).pack(
            encode_documents(batches)
        )
        for rows in iter_blocks(map(_window_to_row, windows), _estimate_row_bytes):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_docs = select_doc_columns(docs, id_col, text_col).sortWithinPartitions(
        "doc_id", "text_hash"
    )
    packed = sorted_docs.select(
        "doc_id", encode_utf8(F.col("text")).alias("text")
    ).mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    n_tokens = (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    return packed.select(
        F.monotonically_increasing_id().alias("sequence_id"),
        "*",
        n_tokens.alias("n_tokens"),
        F.when(F.bit_count(n_tokens) > 1, max_tokens - n_tokens)
        .otherwise(0)
        .alias("padding"),
    )


class SumOfSquaresPacker:
    """Online bin packer that spreads open windows as evenly as possible across fill levels.

    Each document is placed to minimise the sum, over all fill levels, of the squared number of
    partially filled windows. Documents over capacity are first split into full windows and a
    remainder.

    At the end of the input, or when too many windows are open, gaps of at least `least_gap` tokens
    are filled by moving or splitting pieces from the emptiest windows. If `least_gap` equals the
    capacity, documents that fit in one window are never split.
    """

    def __init__(self, capacity: int, least_gap: int) -> None:
        self._capacity = capacity
        self._least_gap = max(least_gap, 1)
        self._at_level = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[Window]] = {}

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Pack the documents, yielding each window as soon as it is closed."""
        for document in documents:
            for begin in range(0, len(document.ids), self._capacity):
                yield from self._place(document.part(begin, begin + self._capacity))
            if self._at_level.sum() > _MOST_OPEN_WINDOWS:
                yield from self._close_all()
        yield from self._close_all()

    def _best_level(self, size: int) -> int:
        """Return the lowest-cost fill level (0 for a new window), preferring the fullest on ties."""
        source_counts = self._at_level[: self._capacity - size + 1]
        target_counts = self._at_level[size:]
        cost_delta = np.where(
            source_counts > 0, 2.0 * (target_counts - source_counts + 1), np.inf
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _place(self, piece: Piece) -> Iterator[Window]:
        window = [piece]
        level = self._best_level(len(piece.ids))
        if level:
            self._at_level[level] -= 1
            window = self._windows[level].pop()
            window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            yield window
        else:
            self._at_level[level] += 1
            self._windows.setdefault(level, []).append(window)

    def _close_all(self) -> Iterator[Window]:
        pending = deque(
            w for level in sorted(self._windows) for w in self._windows[level]
        )
        self._at_level[:], self._windows = 0, {}
        while pending:
            window = pending.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while pending and gap >= self._least_gap:
                piece = pending[0].pop()
                window.append(piece.part(0, gap))
                if len(piece.ids) > gap:
                    pending[0].append(piece.part(gap))
                elif not pending[0]:
                    pending.popleft()
                gap -= len(window[-1].ids)
            yield window


def _window_to_row(window: Window) -> dict:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {"token_ids": b"".join(piece.ids for piece in window), "pieces": pieces}


def _estimate_row_bytes(row: dict) -> int:
    return len(row["token_ids"]) + 100 * len(row["pieces"])
