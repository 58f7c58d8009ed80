"""Per-batch and cumulative metrics for numbered batches of delivered records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.columns import column, evaluate_once, finite_or_null, quoted
from feedwarden.functions.paths import extract_batch_number
from feedwarden.functions.sketches import estimate_sql, sketch_sql
from feedwarden.operators.ordering import RunningAggregate, with_running_aggregates
from feedwarden.schemas import BATCH_KEY
from feedwarden.workspace import materialize


def with_batch(df: DataFrame, file_format: str) -> DataFrame:
    """Add ``batch`` from ``file_name``, keeping only rows from numbered files of `file_format`."""
    batch_number = evaluate_once(extract_batch_number(F.col("file_name"), file_format))
    return df.withColumn("batch", batch_number).filter("batch IS NOT NULL")


def cumulative_metrics(records: DataFrame, amount_col: str, key_col: str) -> DataFrame:
    """Compute cumulative data quality metrics per location, up to and including each batch.

    Each batch is pre-aggregated to one row of deltas, and running totals use only those rows.
    """
    finite_amount = finite_or_null(column(amount_col))
    deltas = records.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("row_count"),
        F.count(column(amount_col)).alias("amounts"),
        F.count(finite_amount).alias("usable_amounts"),
        F.sum(finite_amount).alias("amount_sum"),
        F.count(column(key_col)).alias("keyed_rows"),
    )
    deltas = materialize(
        deltas.join(_unique_key_deltas(records, key_col), list(BATCH_KEY), "left")
    )
    sums = {
        name: RunningAggregate(F.sum, F.col(name))
        for name in deltas.columns
        if name not in BATCH_KEY
    }
    totals = with_running_aggregates(
        deltas.withColumn("batch_rows", F.col("row_count")),
        ["location"],
        F.col("batch"),
        sums,
    )
    return totals.select(
        *BATCH_KEY,
        "batch_rows",
        "row_count",
        F.try_divide("amounts", "row_count").alias(f"{amount_col}_completeness"),
        F.try_divide("amount_sum", "usable_amounts").alias(f"mean_{amount_col}"),
        F.try_divide("single_keys", "keyed_rows").alias(f"{key_col}_uniqueness"),
    )


def _unique_key_deltas(records: DataFrame, key_col: str) -> DataFrame:
    """Return each batch's net change in the number of keys that occur exactly once.

    A key's first occurrence adds one, its second subtracts one, and later ones have no effect.
    Spark limits each key to two rows per task before the shuffle, so hot keys don't cause skew.
    """
    occurrence = F.row_number().over(
        Window.partitionBy("location", "key").orderBy("batch")
    )
    return (
        records.select(*BATCH_KEY, column(key_col).alias("key"))
        .filter("key IS NOT NULL")
        .withColumn("occurrence", occurrence)
        .filter("occurrence <= 2")
        .groupBy(*BATCH_KEY)
        .agg(F.expr("sum(if(occurrence = 1, 1, -1)) AS single_keys"))
    )


def key_sketches(records: DataFrame, key_col: str) -> DataFrame:
    """Return each batch's ``keyed_rows`` count and a bounded-size HLL ``sketch`` of its keys."""
    return records.groupBy(*BATCH_KEY).agg(
        F.count(column(key_col)).alias("keyed_rows"),
        F.expr(f"{sketch_sql(quoted(key_col))} AS sketch"),
    )


def cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct key counts using only `key_sketches` output."""
    aggregates = {"so_far": RunningAggregate(F.hll_union_agg, F.col("sketch"))}
    return with_running_aggregates(
        sketches, ["location"], F.col("batch"), aggregates
    ).selectExpr(
        *BATCH_KEY,
        "keyed_rows",
        f"{estimate_sql('sketch')} AS batch_keys",
        f"{estimate_sql('so_far')} AS cumulative_keys",
    )
