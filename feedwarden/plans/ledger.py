"""Read and maintain the validation ledger.

The ledger is append-only, so a batch can appear more than once. A *run* is the latest row for a
location and ``new_checkpoint``; all reports count runs rather than rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.results import (
    check_failed,
    count_failed_constraints,
    incomplete_columns,
    row_count,
)
from feedwarden.operators.checks import AMOUNT_CHECK, SIZE_CHECK
from feedwarden.operators.joins import lookup_join
from feedwarden.operators.nested import flatten
from feedwarden.operators.ordering import first_per_key, with_previous_row
from feedwarden.schemas import LEDGER_SCHEMA
from feedwarden.sources.tables import StoredTable
from feedwarden.workspace import materialize

RUN_KEY = ("location", "new_checkpoint")


def open_ledger(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ledger table in `folder`. It reads as empty until the first validation run."""
    return StoredTable(spark, folder, LEDGER_SCHEMA)


def deduplicate_runs(ledger: DataFrame) -> DataFrame:
    """Keep the latest row per batch. Prune array columns first to reduce the shuffle size."""
    return first_per_key(ledger, RUN_KEY, [F.desc("run_timestamp")])


def with_last_checkpoint(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``last_checkpoint``, the ledger's highest checkpoint for each row's location."""
    last_checkpoints = ledger.groupBy("location").agg(
        F.max("new_checkpoint").alias("last_checkpoint")
    )
    return lookup_join(df, last_checkpoints, ["location"])


def with_summary(df: DataFrame) -> DataFrame:
    """Add the default suite's results to a batch or file ledger as top-level columns."""
    salary_result = F.get(
        F.filter("validation", lambda entry: entry["check_name"] == AMOUNT_CHECK), 0
    )
    return df.withColumns(
        {
            "row_count": row_count(),
            "size_ok": ~check_failed(SIZE_CHECK),
            "salary_share": salary_result["constraint_metric"]["value"],
            "salary_ok": ~check_failed(AMOUNT_CHECK),
            "incomplete": incomplete_columns(),
            "failed_constraints": count_failed_constraints(),
            "passed": count_failed_constraints() == 0,
        }
    )


def flat_validations(ledger: DataFrame) -> DataFrame:
    """Flatten all ledger rows to one row per validation entry, for tools without array support."""
    return flatten(ledger.select(*RUN_KEY, "run_timestamp", F.inline("validation")))


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored ledger in place and return each run with its ``dropped`` row count."""
    table = open_ledger(spark, folder)
    original_ledger = table.read()
    dropped_counts = materialize(
        original_ledger.groupBy(*RUN_KEY).agg((F.count("*") - 1).alias("dropped"))
    )
    table.replace(deduplicate_runs(original_ledger))
    return table.read().join(dropped_counts, list(RUN_KEY))


def audit(ledger: DataFrame) -> DataFrame:
    """Check the ledger for anomalies, returning one row per batch and ``finding``.

    ``repeated``: a duplicate row was appended. ``rerun``: the batch was revalidated. ``gap``: the
    previous batch is missing. ``clock``: its first timestamp isn't later than the previous batch's.
    """
    batches = ledger.groupBy(*RUN_KEY).agg(
        F.count("*").alias("ledger_rows"),
        F.count_distinct("run_timestamp").alias("launches"),
        F.min("run_timestamp").alias("first_run"),
    )
    findings = F.array(
        F.expr("if(ledger_rows > launches, 'repeated', NULL)"),
        F.expr("if(launches > 1, 'rerun', NULL)"),
        F.expr(
            "if(new_checkpoint > coalesce(previous.new_checkpoint, 0) + 1, 'gap', NULL)"
        ),
        F.expr("if(first_run <= previous.first_run, 'clock', NULL)"),
    )
    return with_previous_row(
        batches, ["location"], "new_checkpoint", ["first_run"]
    ).select(
        *RUN_KEY,
        F.explode(F.array_compact(findings)).alias("finding"),
        "ledger_rows",
        F.col("previous.new_checkpoint").alias("previous_checkpoint"),
    )
