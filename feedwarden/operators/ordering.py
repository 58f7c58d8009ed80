"""Skew-resistant ranking, row numbering and running aggregates that split keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.columns import collection_literal
from feedwarden.operators.joins import lookup_join
from feedwarden.workspace import materialize

Order = Sequence[Column | str]

NUMBERS_PER_BLOCK = 4096
# Low enough to keep a block small when each of its rows is exploded into dozens.
_NUMBERS_PER_SHORT_BLOCK = 128
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MICROS_PER_HOUR = 3_600_000_000
# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


class RunningAggregate(NamedTuple):
    """A cumulative aggregation that applies `aggregate` to `value` within each key.

    The aggregate must accept its own results as input, as sum, min, max and sketch unions do.
    """

    aggregate: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by a non-null `position` that is unique per key.

    A window partitioned only by key would sort a hot key in one task. Instead, positions are
    split into blocks, and only the per-block aggregates are accumulated per key. Each block
    after the first is then seeded with an extra row holding the aggregate of all earlier blocks.

    `block` must be non-decreasing within a key; by default a block spans `NUMBERS_PER_BLOCK`
    positions. `df` is read twice, so materialize it first if it is expensive to compute.
    """
    block = F.floor(position / NUMBERS_PER_BLOCK) if block is None else block
    values = {name: spec.value for name, spec in aggregates.items()}
    agg_exprs = {name: spec.aggregate(name) for name, spec in aggregates.items()}
    with_blocks_df = df.withColumns({"_block": block, "_position": position, **values})

    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_df = (
        with_blocks_df.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            *keys,
            "_block",
            F.row_number().over(key_window).alias("_block_no"),
            *(
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            ),
        )
        .filter("_block_no > 1")
        .drop("_block_no")
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        with_blocks_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_position IS NOT NULL")
        .drop("_block", "_position")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], position: str, lag_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with the `position` and `lag_columns` of the key's preceding row.

    The lag is computed within each block, which takes one shuffle, or none after
    `partition_by_block`. Only the first row of each block is shuffled again, to get the last row
    of the preceding block. Rows with a null position are dropped.
    """
    row = F.struct(position, *lag_columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = materialize(
        df.withColumn("_block", _short_block_id(position))
        .withColumns(
            {
                "previous": F.max(row).over(preceding_window),
                "_last": F.max(row).over(full_window),
            }
        )
        .drop("_block")
    )
    is_first = F.col("previous").isNull()
    aggregates = {"previous": RunningAggregate(F.max, F.col("_last"))}
    first_rows_df = with_running_aggregates(
        lagged_df.filter(is_first),
        keys,
        F.col(position),
        aggregates,
        include_current=False,
    )
    return (
        lagged_df.filter(~is_first & F.col(position).isNotNull())
        .unionByName(first_rows_df)
        .drop("_last")
    )


def partition_by_block(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Repartition for a later `with_previous_row` over `keys` or a superset of them.

    Use this before exploding arrays, which are much cheaper to shuffle unexploded. The session's
    full partition count is set explicitly so that AQE doesn't coalesce based on that small size.
    """
    conf = df.sparkSession.conf
    num_partitions = conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    return df.repartition(int(num_partitions), *keys, _short_block_id(position))


def _short_block_id(position: str) -> Column:
    return F.floor(F.col(position) / _NUMBERS_PER_SHORT_BLOCK)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in `order`. Spark shuffles only one row per key and task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return all rows tied for the latest `time_column` per key. Key matching is null-safe.

    The number of ties is unbounded, so this uses a semi join rather than a ranking window.
    """
    join_key = F.struct(*keys, time_column).alias("_mark")
    latest_df = (
        df.groupBy(*keys).agg(F.max(time_column).alias(time_column)).select(join_key)
    )
    return lookup_join(
        df.select("*", join_key), latest_df, ["_mark"], "left_semi"
    ).drop("_mark")


def rank_newest_first(
    df: DataFrame, keys: Sequence[str], time_column: str, output_column: str
) -> DataFrame:
    """Add a dense rank per key, with rank 1 for the latest timestamp.

    Only distinct timestamps are ranked, in hourly blocks. Keys and `time_column` must be non-null.
    """
    sort_key = -F.unix_micros(time_column)
    ranks = with_running_aggregates(
        df.select(*keys, time_column).distinct(),
        keys,
        sort_key,
        {output_column: RunningAggregate(F.sum, F.lit(1))},
        block=F.floor(sort_key / _MICROS_PER_HOUR),
    )
    return lookup_join(df, ranks, [*keys, time_column])


def with_row_numbers(
    df: DataFrame, order: Order, output_column: str, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Sort globally and add 1-based row numbers in parallel, preserving the partition order.

    Only per-partition row counts are collected. The sorted rows are materialized first to keep
    the numbering deterministic across task retries. `drop_columns` lists columns that are needed
    only for sorting.
    """
    sorted_df = materialize(df.orderBy(*order).drop(*drop_columns))
    partition_id = F.spark_partition_id()
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    row_number = (
        collection_literal(list(partition_starts), "array<bigint>")[partition_id]
        + row_offset
    )
    return sorted_df.select(row_number.alias(output_column), "*")


def preview(df: DataFrame, order: Order, num_rows: int = 20) -> DataFrame:
    """Return the top rows in `order` with their ``position``. Each task emits only its top N."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(num_rows).select(position.alias("position"), "*")
