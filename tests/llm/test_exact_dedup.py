"""Tests for exact deduplication, including buckets small enough to force recursion."""

from pathlib import Path

import pyarrow as pa
import pytest

from feedwarden.llm import exact_dedup
from feedwarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from feedwarden.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from feedwarden.operators import joins
from feedwarden.workspace import get_shared_folder
from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted
from tests.llm.odd_corpus import collect_by_id, make_documents_df


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        exact_duplicate_groups(spark, corpus), EXACT_DUPLICATE_GROUPS_SQL, corpus
    )


def test_oversized_buckets_with_hot_key_are_split_recursively(spark, monkeypatch):
    def spy(collapsed, level, *args):
        levels.append(level)
        return original_group(collapsed, level, *args)

    levels, original_group = [], exact_dedup._group
    monkeypatch.setattr(exact_dedup, "_group", spy)
    text_expr = "if(id % 3 = 0, 'Hot', 'text ' || id % 100) AS text"
    docs_df = spark.range(0, 600, 1, 24).selectExpr("id AS doc_id", text_expr)
    ids_by_text = {}
    for doc_id, (text,) in collect_by_id(docs_df).items():
        ids_by_text.setdefault(text, []).append(doc_id)

    actual_df = find_exact_duplicates(docs_df, bucket_bytes=1000)
    assert collect_by_id(actual_df, "doc_id", "keep_id", "group_size", "kept") == {
        n: (max(ids), len(ids), n == max(ids))
        for ids in ids_by_text.values()
        for n in ids
    }
    assert max(levels) >= 1
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("dedup-spill-*")
    )


def test_hash_collisions_are_not_treated_as_duplicates():
    records = pa.table({"doc_id": [1, 2, 3, None], "text_hash": [0] * 4})
    representatives = exact_dedup._find_representatives(
        records, [b"ab", b"ac", b"ab", b"ac"], [7] * 4
    )
    assert representatives.tolist() == [2, 1, 2, 1]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_deduplicates_identical_rows_and_rows_with_null_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "B"), (None, "c"), (None, "c")]
    docs_df = make_documents_df(spark, *rows, (2, None), (3, ""))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, ""),
        (None, "c"),
    ]
    assert (
        collect_sorted(find_exact_duplicates(docs_df), "group_size", "kept")
        == [(2, False)] * 4 + [(2, True)] * 4
    )
