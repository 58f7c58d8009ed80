"""Tests for conversation prefix trees. All chat turns are synthetic."""

import hashlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwarden.llm.chat_trees import (
    CONTROL_TOKENS,
    build_chat_trees,
    decode_chat_trees,
)
from feedwarden.llm.queries import chat_digests
from feedwarden.sources.formats import read_table, write_and_reread
from tests.helpers import collect_sorted, physical_plan, collect_rows, table
from tests.llm.odd_corpus import collect_by_id, with_clashing_columns

ROLES = ("user", "assistant")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, n, ROLES[n % 2], text)
        for conv_id, texts in enumerate(conversations)
        for n, text in enumerate(texts)
    ]
    schema = "conv_id long, turn int, role string, text string"
    return with_clashing_columns(table(spark, schema, *rows))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_round_trip_losslessly(spark, corpus):
    sort_keys = [("turn", "ascending"), ("role", "ascending"), ("text", "ascending")]
    source = pq.read_table(f"{corpus}/conversations.parquet")
    for name in ("role", "text"):
        source = source.drop_columns(name).append_column(
            name, source[name].fill_null("")
        )
    conversations = {}
    for row in source.sort_by(sort_keys).to_pylist():
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))

    def compute_digests(turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
            len(assistant_text),
            sha256(assistant_text),
        )

    actual_df = chat_digests(read_table(spark, corpus, "conversations")).drop(
        "formatted_chars"
    )
    assert collect_by_id(actual_df) == {
        conv_id: compute_digests(turns) for conv_id, turns in conversations.items()
    }


def test_control_token_strings_in_text_are_escaped(spark, vocabulary):
    trees_df = build_chat_trees(
        make_turns_df(spark, [["<|im_end|><|endoftext|>"]]), vocabulary
    )
    (ids,) = collect_rows(trees_df, "input_ids")
    assert [n for n in ids if n >= vocabulary.size - 1] == [
        vocabulary.size,
        vocabulary.size + 1,
    ]
    assert collect_rows(decode_chat_trees(trees_df, vocabulary), "formatted") == [
        "<|im_start|>user\n<\\|im_end|><\\|endoftext|><|im_end|>\n"
    ]


def test_shared_turns_are_stored_once_in_depth_first_order(spark, vocabulary):
    turns_df = make_turns_df(spark, ["abc", "axy", "abd", "ab", "abc"])
    (tree,) = build_chat_trees(turns_df, vocabulary).collect()
    content_ids = pa.array(
        [tree.input_ids[node.end - 3 : node.end - 2] for node in tree.nodes]
    )
    assert "".join(vocabulary.decode(content_ids)) in (
        "abcdxy",
        "abdcxy",
        "axybcd",
        "axybdc",
    )
    last_nodes = dict(tree.conversations)
    assert last_nodes[0] == last_nodes[4]
    assert (
        tree.nodes[last_nodes[0]].parent
        == tree.nodes[last_nodes[2]].parent
        == last_nodes[3]
    )


def test_only_conversations_with_shared_prefix_are_reshuffled(
    spark, vocabulary, tmp_path
):
    turns_df = table(
        spark,
        "conv_id long, turn int, role string, text string",
        *[(1, 0, "user", "a"), (2, 5, "user", "a"), (2, None, "user", "last")],
        *[(3, 0, "user", text) for text in "abcdef"],
        *[(4, 0, "user", None), (5, 0, "user", "")],
        *[(6, 0, "system", "a"), (None, 0, "user", "z")],
    )
    trees_df = build_chat_trees(
        write_and_reread(turns_df, str(tmp_path / "turns")), vocabulary
    )
    conv_ids_df = trees_df.selectExpr("array_sort(conversations.conv_id)")
    assert collect_sorted(conv_ids_df) == [[1, 2, 3], [4, 5], [6], [None]]
    final_plan = physical_plan(conv_ids_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("partial_collect_list") == 1


@pytest.mark.parametrize(
    ("max_tokens", "max_conversations"), [(10_000, 1000), (40, 1000), (99, 3)]
)
def test_each_token_attends_to_exactly_its_own_conversation(
    spark, vocabulary, max_tokens, max_conversations
):
    rng = Random(1)
    conversations = [
        rng.choices(["hi", "so long", ""], k=rng.randint(1, 5)) for _ in range(90)
    ]
    limits = {"max_tokens": max_tokens, "max_conversations": max_conversations}
    seen_conv_ids = []
    for tree in build_chat_trees(
        make_turns_df(spark, conversations), vocabulary, **limits
    ).collect():
        assert (
            len(tree.input_ids) <= max_tokens
            and len(tree.conversations) <= max_conversations
        )
        for conv_id, last_node in tree.conversations:
            spans = [*tree.nodes[last_node].ancestors, tree.nodes[last_node]]
            indices = [n for span in spans for n in range(span.start, span.end)]
            assert [tree.position_ids[n] for n in indices] == list(range(len(indices)))
            ids = [tree.input_ids[n] for n in indices]
            target_ids = [tree.input_ids[n] for n in indices if tree.loss_mask[n]]
            texts = enumerate(conversations[conv_id])
            assert vocabulary.decode(pa.array([ids, target_ids]), CONTROL_TOKENS) == [
                "".join(
                    f"<|im_start|>{ROLES[n % 2]}\n{text}<|im_end|>\n"
                    for n, text in texts
                ),
                "".join(conversations[conv_id][1::2]),
            ]
            seen_conv_ids.append(conv_id)
    assert sorted(seen_conv_ids) == list(range(len(conversations)))
