"""Data quality trend reports computed from the ledger only. Runs are ordered by batch number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import utc_date
from feedwarden.functions.results import failed_checks, profiled_columns, size_metric
from feedwarden.operators.ordering import (
    RunningAggregate,
    partition_by_block,
    with_running_aggregates,
    with_previous_row,
)
from feedwarden.plans.ledger import RUN_KEY, deduplicate_runs
from feedwarden.workspace import materialize

METRIC_KEY = ("location", "name", "instance")


def get_run_metrics(ledger: DataFrame, *, by_block: bool = False) -> DataFrame:
    """Return one row per run and metric, excluding failed metrics, whose 0 is a placeholder.

    If `by_block` is set, consecutive runs of a location are colocated before exploding the metrics.
    """
    runs = deduplicate_runs(ledger)
    if by_block:
        runs = partition_by_block(runs, ["location"], "new_checkpoint")
    metrics = runs.select(*RUN_KEY, "run_timestamp", F.inline("metrics"))
    return metrics.filter("success").drop("success")


def metric_series(ledger: DataFrame) -> DataFrame:
    """Return the rows of `get_run_metrics` with each metric's previous value and checkpoint."""
    metrics = get_run_metrics(ledger, by_block=True)
    return with_previous_row(
        metrics, METRIC_KEY, "new_checkpoint", ["value"]
    ).selectExpr(
        *RUN_KEY,
        "name",
        "instance",
        "entity",
        "run_timestamp",
        "value",
        "previous.new_checkpoint AS previous_checkpoint",
        "previous.value AS previous_value",
    )


def failure_rates(ledger: DataFrame) -> DataFrame:
    """Return the failure rate, failing location count and worst value per format and constraint."""
    constraint_key = ("datatype", "check_name", "constraint_name")
    # Zip only the required nested fields so the rest are pruned from the scan and the shuffle.
    entries = F.arrays_zip(
        "validation.check_name",
        "validation.constraint_name",
        "validation.constraint_success",
        "validation.constraint_metric.success",
        "validation.constraint_metric.value",
    )
    location_stats = (
        deduplicate_runs(ledger.withColumn("entries", entries))
        .select("location", "datatype", F.inline("entries"))
        .selectExpr(
            *constraint_key,
            "if(constraint_success, NULL, location) AS failing_location",
            "NOT constraint_success AS failed",
            "if(success, value, NULL) AS value",
        )
        .groupBy(*constraint_key, "failing_location")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(failed) AS failures"),
            F.expr("count_if(failed AND value IS NULL) AS uncomputed"),
            F.expr("min(value) FILTER (WHERE failed) AS worst_value"),
        )
    )
    return location_stats.groupBy(*constraint_key).agg(
        F.expr("sum(runs) AS runs"),
        F.expr("sum(failures) AS failures"),
        F.expr("sum(failures) / sum(runs) AS failure_rate"),
        F.expr("sum(uncomputed) AS uncomputed"),
        F.expr("count(failing_location) AS failing_locations"),
        F.expr("min(worst_value) AS worst_value"),
    )


def get_check_outcomes(ledger: DataFrame) -> DataFrame:
    """Return one row per run and ``check_name`` with a ``failed`` flag."""
    run_checks = ledger.select(
        *RUN_KEY,
        "run_timestamp",
        F.array_distinct("validation.check_name").alias("checks"),
        failed_checks().alias("failed_checks"),
    )
    return (
        deduplicate_runs(run_checks)
        .withColumn("check_name", F.explode("checks"))
        .withColumn("failed", F.expr("array_contains(failed_checks, check_name)"))
        .drop("checks", "failed_checks")
    )


def incidents(ledger: DataFrame) -> DataFrame:
    """Return one row per incident: consecutive runs in which a location failed the same check.

    Failed runs are grouped by their next passing run, which marks the recovery.
    ``recovered_at`` is null while the incident is open.
    """
    outcomes = materialize(get_check_outcomes(ledger))
    passing_run = F.when(~F.col("failed"), F.struct("new_checkpoint", "run_timestamp"))
    reverse_order = -F.col("new_checkpoint").cast("bigint")
    partition_columns = ["location", "check_name"]
    return (
        with_running_aggregates(
            outcomes,
            partition_columns,
            reverse_order,
            {"recovery": RunningAggregate(F.min, passing_run)},
        )
        .filter("failed")
        .groupBy(*partition_columns, "recovery")
        .agg(
            F.min("new_checkpoint").alias("first_checkpoint"),
            F.max("new_checkpoint").alias("last_checkpoint"),
            F.count("*").alias("runs"),
            F.min_by("run_timestamp", "new_checkpoint").alias("started_at"),
        )
        .selectExpr("* EXCEPT (recovery)", "recovery.run_timestamp AS recovered_at")
    )


def completeness_by_month(ledger: DataFrame) -> DataFrame:
    """Return completeness per format, UTC month and column, weighted by batch size."""
    batch_completeness = (
        deduplicate_runs(ledger)
        .select(
            "datatype",
            F.date_format(utc_date(F.col("run_timestamp")), "yyyy-MM").alias(
                "run_month"
            ),
            size_metric()["value"].alias("size"),
            "metrics",
        )
        .filter("size > 0")
        .selectExpr("datatype", "run_month", "size", "inline(metrics)")
        .filter("name = 'Completeness' AND success")
    )
    return batch_completeness.groupBy("datatype", "run_month", "instance").agg(
        F.expr("count(*) AS runs"),
        F.expr("sum(size) AS row_count"),
        F.expr("sum(value * size) / sum(size) AS completeness"),
        F.expr("min(value) AS lowest"),
    )


def schema_changes(ledger: DataFrame) -> DataFrame:
    """Return the columns that each run ``added`` or ``removed`` relative to the previous run."""
    run_schemas = deduplicate_runs(
        ledger.select(*RUN_KEY, "run_timestamp", profiled_columns().alias("columns"))
    )
    return (
        with_previous_row(run_schemas, ["location"], "new_checkpoint", ["columns"])
        .selectExpr(
            "*",
            """explode(
                array_except(columns, previous.columns) || array_except(previous.columns, columns)
            ) AS column_name""",
        )
        .selectExpr(
            *RUN_KEY,
            "column_name",
            "if(array_contains(columns, column_name), 'added', 'removed') AS change",
            "previous.new_checkpoint AS previous_checkpoint",
            "run_timestamp",
        )
    )
