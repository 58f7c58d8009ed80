"""Union and skew-aware join helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.workspace import materialize

BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 10_000
MOST_HOT_KEYS = 1000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_labeled(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union `tables`, prepending a `label` column with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to a `lookup` with at most one row per key.

    The lookup is materialized and its size measured. Up to `BROADCAST_BYTES` it is broadcast, so
    `df` isn't shuffled. A larger lookup is split: hot keys use a broadcast join and all other
    keys use a sort-merge join. `how` must be inner, left, left_semi or left_anti.
    """
    join_keys = list(join_keys)
    lookup = materialize(lookup)
    lookup_bytes = (
        lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), join_keys, how)

    hot_keys = F.broadcast(materialize(_find_hot_keys(df, join_keys)))
    # Force a sort-merge join, or Spark may underestimate the lookup's size and broadcast it.
    shuffled_lookup = lookup.hint("merge")
    if hot_keys.isEmpty():
        return df.join(shuffled_lookup, join_keys, how)
    is_hot = F.struct(*join_keys) == F.col("_hot_key")
    hot_lookup = F.broadcast(lookup.join(hot_keys, is_hot, "left_semi"))
    hot_df = df.join(hot_keys, is_hot, "left_semi").join(hot_lookup, join_keys, how)
    remaining_df = df.join(hot_keys, is_hot, "left_anti").join(
        shuffled_lookup, join_keys, how
    )
    return hot_df.unionByName(remaining_df)


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return up to `MOST_HOT_KEYS` hot keys, wrapped in structs so that null keys also match."""
    counts = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    hot_keys = counts.filter(F.col("_rows") >= HOT_KEY_ROWS).orderBy(F.desc("_rows"))
    return hot_keys.limit(MOST_HOT_KEYS).select(F.struct(*join_keys).alias("_hot_key"))
