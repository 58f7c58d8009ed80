"""Tests that a lookup join returns the same rows under every join strategy."""

import pytest

from feedwarden.operators import joins
from tests.helpers import collect_sorted, physical_plan, table

JOIN_STRATEGIES = {
    "broadcast": {},
    "shuffled": {"BROADCAST_BYTES": 0},
    "split": {"BROADCAST_BYTES": 0, "HOT_KEY_ROWS": 10},
    "more hot keys than fit": {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_ROWS": 1,
        "MOST_HOT_KEYS": 4,
    },
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_lookup_join_matches_builtin_join(spark, monkeypatch, way, how):
    for setting, value in JOIN_STRATEGIES[way].items():
        monkeypatch.setattr(joins, setting, value)
    keys = [*range(12), *[1] * 40, *[99] * 40, *[None] * 40]
    skewed_df = table(spark, "k int, part string", *((key, "p") for key in keys))
    lookup_df = table(
        spark, "k int, part string, v int", *((k, "p", 7) for k in (None, *range(6)))
    )

    joined_df = joins.lookup_join(skewed_df, lookup_df, ["k", "part"], how)
    assert ("SortMergeJoin" in physical_plan(joined_df)) == (way != "broadcast")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, ["k", "part"], how)
    )


def test_union_resolves_columns_by_name_and_keeps_duplicates(spark):
    first_df = table(spark, "a int, b int", (1, 2), (1, 2))
    second_df = table(spark, "b int, a int", (2, 1))
    assert collect_sorted(
        joins.union_labeled({"x": first_df, "y": second_df}, "source")
    ) == [
        ("x", 1, 2),
        ("x", 1, 2),
        ("y", 1, 2),
    ]
