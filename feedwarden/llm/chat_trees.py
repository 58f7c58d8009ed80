"""Format conversations as prefix trees so that shared leading turns are computed only once.

Sorting conversations by their turns puts them in depth-first order, so trees can be built in a
single pass, and range partitioning splits even the largest group with a common prefix. A
conversation with a unique first turn forms its own tree and skips the sort.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.columns import column
from feedwarden.llm import chat_template
from feedwarden.llm.bpe import ID_TYPE, Encoder, Vocabulary
from feedwarden.llm.workers import ddl_to_arrow_schema, iter_blocks, prepare_workers
from feedwarden.workspace import materialize

# Control tokens take the first IDs after the vocabulary.
CONTROL_TOKENS = (chat_template.TURN_START, chat_template.TURN_END)

_TOKENS_PER_BATCH = 1 << 18
_TREE_SCHEMA = """input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, parent int,
        ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, node int>>"""
_DECODED_SCHEMA = "conv_id long, formatted string, loss_texts array<string>"


class _Turn(NamedTuple):
    content: tuple[bytes, bytes]
    ids: np.ndarray
    loss_mask: np.ndarray


class _Node(NamedTuple):
    start: int
    end: int
    parent: int | None
    ancestors: list[tuple[int, int]]


def build_chat_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    loss_role: str = "assistant",
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Merge conversations with the same first turn into prefix trees, one row per tree.

    `input_ids` holds each distinct turn once, in depth-first order. `position_ids` gives each
    token's position within its conversation, and `loss_mask` marks the text of `loss_role` turns.
    `nodes` gives each turn's span and the spans of its `ancestors`: a token attends to those and,
    causally, to its own span. `conversations` maps each conversation to its last node.

    A group exceeding `max_tokens` or `max_conversations` is split into several trees, but a
    conversation is never truncated. Null roles and texts are treated as empty, and rows with a
    null ID form one conversation. Turns are ordered by `order_col` (nulls last), then role, then
    text; duplicate rows are kept. Other columns are ignored, and empty input gives empty output.
    """
    if not vocabulary.lossless:
        raise ValueError("Conversations need a vocabulary that can restore every text")
    prepare_workers(turns.sparkSession)
    schema = ddl_to_arrow_schema(_TREE_SCHEMA)
    turns = turns.select(
        column(id_col).cast("long").alias("conv_id"),
        column(order_col).alias("order"),
        column(role_col).cast("string").alias("role"),
        column(text_col).cast("string").alias("text"),
    )

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _merge_into_trees(
            _tokenize(batches, vocabulary, loss_role), max_tokens, max_conversations
        )
        for rows in iter_blocks(
            trees, lambda tree: len(tree["input_ids"]), _TOKENS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return _sort_conversations_depth_first(turns).mapInArrow(
        build_partition_trees, _TREE_SCHEMA
    )


def decode_chat_trees(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the tokens that each conversation's last token attends to, to audit training data.

    Returns `conv_id`, the `formatted` text, its parsed `turns`, and the `loss_text` selected by
    the loss mask.
    """
    prepare_workers(trees.sparkSession)
    schema = ddl_to_arrow_schema(_DECODED_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            r
            for b in batches
            for tree in zip(*b.columns)
            for r in _decode_tree(vocabulary, *tree)
        )
        for block in iter_blocks(rows, lambda row: len(row["formatted"])):
            yield pa.RecordBatch.from_pylist(block, schema)

    projected = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(decode_partition, _DECODED_SCHEMA).select(
        "conv_id",
        "formatted",
        chat_template.parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_texts", chat_template.unescape), "").alias(
            "loss_text"
        ),
    )


def _sort_conversations_depth_first(turns: DataFrame) -> DataFrame:
    """Return each `conv_id` with its escaped `turns`, ordered so shared prefixes are adjacent."""
    # A non-nullable join key avoids a pushed-down null filter, so both joins reuse one shuffle.
    keyed = turns.withColumn("key", F.struct("conv_id"))
    turn = F.struct(F.isnull("order").alias("is_last"), "order", "role", "text")
    conversations = keyed.groupBy("key").agg(F.collect_list(turn).alias("turns"))
    singleton_keys = materialize(_find_collision_free_keys(keyed)).hint("shuffle_hash")
    escaped = F.transform(
        F.array_sort("turns"),
        lambda t: F.array(
            chat_template.escape_role(t["role"]), chat_template.escape(t["text"])
        ),
    ).cast("array<array<binary>>")
    singletons, merge_candidates = (
        conversations.join(singleton_keys, "key", how).select(
            "key.conv_id", escaped.alias("turns")
        )
        for how in ("left_semi", "left_anti")
    )
    merge_candidates = (
        merge_candidates.withColumn(
            "path", F.transform("turns", lambda t: F.xxhash64(t))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    return singletons.union(merge_candidates.drop("path"))


def _find_collision_free_keys(turns: DataFrame) -> DataFrame:
    """Return the keys of conversations whose first turn has no ties and a unique hash."""
    window = Window.partitionBy("key")
    content_hash = F.xxhash64(
        *(F.coalesce(name, F.lit("")) for name in ("role", "text"))
    )
    first_turns = (
        turns.select("key", "order", content_hash.alias("content"))
        .withColumn("rank", F.rank().over(window.orderBy(F.asc_nulls_last("order"))))
        .filter("rank = 1")
        .withColumn("ties", F.count("*").over(window))
    )
    hash_counts = first_turns.groupBy("content").agg(
        F.min("key.conv_id").alias("conv_id"), F.sum("ties").alias("n")
    )
    return hash_counts.filter("n = 1").select(F.struct("conv_id").alias("key"))


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, loss_role: str
) -> Iterator[tuple[int, list[_Turn]]]:
    """Tokenize roles and texts separately so that the loss mask aligns with token boundaries."""
    encoder = Encoder(vocabulary)
    start = [vocabulary.size]
    end = [vocabulary.size + 1]
    line_break = encoder.encode([b"\n"]).flatten().to_numpy()
    for batch in batches:
        conversations = batch["turns"].to_pylist()
        parts = [part for turns in conversations for turn in turns for part in turn]
        encoded = (ids.values.to_numpy() for ids in encoder.encode(parts))
        for conv_id, contents in zip(batch["conv_id"].to_pylist(), conversations):
            turns = []
            for role, text in contents:
                segments = [
                    start,
                    next(encoded),
                    line_break,
                    next(encoded),
                    end,
                    line_break,
                ]
                is_target = [
                    False,
                    False,
                    False,
                    role == loss_role.encode(),
                    False,
                    False,
                ]
                mask = np.repeat(is_target, [*map(len, segments)])
                turns.append(
                    _Turn((role, text), np.concatenate(segments, dtype=ID_TYPE), mask)
                )
            yield conv_id, turns


def _merge_into_trees(
    conversations: Iterable[tuple[int, list[_Turn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    tree = _Tree()
    for conv_id, turns in conversations:
        prefix_len = tree.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        overflows = n_new_tokens and tree.size + n_new_tokens > max_tokens
        if tree.members and (
            not prefix_len or overflows or len(tree.members) >= max_conversations
        ):
            yield tree.as_row()
            tree, prefix_len = _Tree(), 0
        tree.add(conv_id, turns, prefix_len)
    if tree.members:
        yield tree.as_row()


class _Tree:
    """A prefix tree built from sorted conversations by extending its most recent branch."""

    def __init__(self) -> None:
        self.size = 0
        self.members: list[tuple[int, int]] = []
        self._turns: list[_Turn] = []
        self._nodes: list[_Node] = []
        self._branch: list[int] = []

    def shared_turns(self, turns: list[_Turn]) -> int:
        matches = [
            self._turns[i].content == turn.content
            for i, turn in zip(self._branch, turns)
        ]
        return [*matches, False].index(False)

    def add(self, conv_id: int, turns: list[_Turn], prefix_len: int) -> None:
        del self._branch[prefix_len:]
        for turn in turns[prefix_len:]:
            parent = self._branch[-1] if self._branch else None
            ancestors = (
                [] if parent is None else _get_attention_spans(self._nodes[parent])
            )
            self._branch.append(len(self._nodes))
            self._nodes.append(
                _Node(self.size, self.size + len(turn.ids), parent, ancestors)
            )
            self._turns.append(turn)
            self.size += len(turn.ids)
        self.members.append((conv_id, self._branch[-1]))

    def as_row(self) -> dict:
        positions = [
            np.arange(node.end - node.start)
            + sum(end - start for start, end in node.ancestors)
            for node in self._nodes
        ]
        return {
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self.members,
        }


def _get_attention_spans(node: _Node) -> list[tuple[int, int]]:
    """Return the spans of a node and its ancestors, merging adjacent spans."""
    if node.ancestors and node.ancestors[-1][1] == node.start:
        return [*node.ancestors[:-1], (node.ancestors[-1][0], node.end)]
    return [*node.ancestors, (node.start, node.end)]


def _decode_tree(
    vocabulary: Vocabulary,
    input_ids: pa.ListScalar,
    loss_mask: pa.ListScalar,
    nodes: pa.ListScalar,
    conversations: pa.ListScalar,
) -> Iterator[dict]:
    ids = np.asarray(input_ids.values)
    mask = np.asarray(loss_mask.values)
    for conversation in conversations.as_py():
        last_node = nodes[conversation["node"]].as_py()
        indices = np.concatenate(
            [
                np.arange(s["start"], s["end"])
                for s in [*last_node["ancestors"], last_node]
            ]
        )
        targets = np.split(ids[indices], np.flatnonzero(np.diff(mask[indices])) + 1)[
            1::2
        ]
        formatted, *loss_texts = vocabulary.decode(
            pa.array([ids[indices], *targets]), CONTROL_TOKENS
        )
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "loss_texts": loss_texts,
        }
