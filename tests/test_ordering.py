"""Check the skew-safe ordering operators against standard window functions."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwarden.operators.ordering import (
    RunningAggregate,
    latest_per_key,
    with_row_numbers,
    partition_by_block,
    rank_newest_first,
    with_running_aggregates,
    with_previous_row,
)
from feedwarden.plans.users import export_sorted
from feedwarden.workspace import session_settings
from tests.helpers import collect_sorted, collect_rows, table


@pytest.fixture
def series(spark):
    """Return rows whose keys span many blocks, with gaps, negative positions and null values."""
    rng = Random(1)
    records = [
        (key, position, rng.choice([None, rng.randint(-5, 5)]))
        for key in ("hot", "other", None)
        for position in {*rng.sample(range(-9000, 40_000), 40), 4095, 4096, 10**14}
    ]
    return table(spark, "k string, p bigint, x int", *records, ("lone", 1, 1))


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_accumulate_across_blocks(series, include_current):
    window = Window.partitionBy("k").orderBy("p")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("x")),
        "least": RunningAggregate(F.min, F.col("x")),
    }
    actual_df = with_running_aggregates(
        series, ["k"], F.col("p"), aggregates, include_current=include_current
    )
    assert collect_sorted(actual_df) == collect_sorted(
        series.select("*", F.sum("x").over(window), F.min("x").over(window))
    )


def test_previous_row_matches_lag_across_blocks_including_nulls(series):
    lag_exprs = (f"lag({name}) OVER (PARTITION BY k ORDER BY p)" for name in ("p", "x"))
    actual_df = with_previous_row(series, ["k"], "p", ["x"])
    assert collect_sorted(
        actual_df, "k", "p", "previous.p", "previous.x"
    ) == collect_sorted(series, "k", "p", *lag_exprs)


def test_previous_row_with_duplicate_and_null_positions(spark):
    records = [("a", None, 1), ("a", None, 2), *[("a", 5, 3), ("a", 9000, 4)] * 2]
    actual_df = with_previous_row(
        table(spark, "k string, p int, x int", *records), ["k"], "p", ["x"]
    )
    expected = [(5, 5, 3), (5, None, 2), (9000, 5, 3), (9000, 9000, 4)]
    assert collect_sorted(actual_df, "p", "previous.p", "previous.x") == expected


def test_hot_key_blocks_are_distributed_across_all_partitions(spark):
    partitioned_df = partition_by_block(
        spark.range(20_000).withColumn("k", F.lit("hot")), ["k"], "id"
    )
    partition_sizes = collect_rows(
        partitioned_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_dense_ranks_span_hours_and_keep_ties(spark):
    df = spark.range(300).selectExpr(
        "id % 2 AS k", "timestamp_seconds(id * id % 97 * 500) AS t"
    )
    expected = collect_sorted(
        df, "k", "t", "dense_rank() OVER (PARTITION BY k ORDER BY t DESC)"
    )
    assert collect_sorted(rank_newest_first(df, ["k"], "t", "rank")) == expected


def test_latest_per_key_keeps_ties_duplicates_and_null_keys(spark):
    expected = [
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("b", None, "x"),
        (None, 5, "x"),
    ]
    df = table(
        spark, "k string, t int, v string", *expected, ("a", 1, "z"), ("a", None, "z")
    )
    assert collect_sorted(latest_per_key(df, ["k"], "t")) == expected


def test_row_numbers_on_empty_input(spark):
    assert collect_rows(with_row_numbers(table(spark, "x int"), ["x"], "n")) == []


def test_export_is_globally_sorted_and_splits_hot_key_across_files(
    spark, tmp_path, unmerged_partitions
):
    df = spark.range(0, 5000, 1, 6).selectExpr(
        "id", "if(id % 2 = 0, 0, id * 7 % 13) AS secret"
    )
    export_sorted(df, ["secret", "id"], ["id"], str(tmp_path / "out"))

    files = [pq.read_table(path) for path in sorted((tmp_path / "out").glob("part-*"))]
    expected = enumerate(collect_rows(df.orderBy("secret", "id"), "id"), start=1)
    assert [row for file in files for row in file.to_pylist()] == [
        {"position": position, "id": key} for position, key in expected
    ]
    assert max(map(len, files)) < 1500
