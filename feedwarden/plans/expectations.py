"""Learn metric bounds and thresholds from historical data, so checks can allow normal variation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import collection_literal
from feedwarden.functions.results import size_metric
from feedwarden.operators.analyzers import (
    Analyzer,
    Completeness,
    NonNegative,
    Uniqueness,
)
from feedwarden.operators.joins import lookup_join
from feedwarden.operators.metrics import analyze
from feedwarden.plans.history import METRIC_KEY, get_run_metrics
from feedwarden.plans.ledger import RUN_KEY, deduplicate_runs, with_last_checkpoint
from feedwarden.sources.tables import StoredTable
from feedwarden.workspace import collect_bounded, materialize

MIN_TRAINING_RUNS = 5
STDDEV_MULTIPLIER = 3
# A constant metric has zero-width bounds, so floating-point error alone would flag an anomaly.
TOLERANCE = 1e-9

_MAX_CONSTRAINTS = 100_000
_LEARNABLE_ANALYZERS = {
    cls.__name__: cls for cls in (Completeness, NonNegative, Uniqueness)
}


def learn_bounds(metrics: DataFrame) -> DataFrame:
    """Compute bounds per location and metric: mean +/- `STDDEV_MULTIPLIER` standard deviations."""
    margin = STDDEV_MULTIPLIER * F.stddev_samp("value")
    bounds = metrics.groupBy(*METRIC_KEY).agg(
        F.count("*").alias("trained_on"),
        F.avg("value").alias("expected"),
        (F.avg("value") - margin).alias("lower_bound"),
        (F.avg("value") + margin).alias("upper_bound"),
    )
    return bounds.filter(F.col("trained_on") >= MIN_TRAINING_RUNS)


def flag_anomalies(metrics: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the metrics that have bounds, flagging out-of-range values as ``anomalous``."""
    excess = F.expr("greatest(lower_bound - value, value - upper_bound)")
    return metrics.join(bounds, list(METRIC_KEY)).withColumn(
        "anomalous", excess > TOLERANCE
    )


def check_latest_runs(ledger: DataFrame, bounds_path: str) -> DataFrame:
    """Learn and store bounds from each location's earlier runs; flag anomalies in its latest."""
    runs_df = with_last_checkpoint(ledger, ledger)
    is_latest = F.expr("new_checkpoint = last_checkpoint")
    bounds_table = StoredTable(ledger.sparkSession, bounds_path)
    bounds_table.replace(learn_bounds(get_run_metrics(runs_df.filter(~is_latest))))
    return flag_anomalies(
        get_run_metrics(runs_df.filter(is_latest)), bounds_table.read()
    )


def forecast_sizes(ledger: DataFrame) -> DataFrame:
    """Forecast each location's next batch size with a least-squares linear regression.

    Residuals are computed in a second pass. Deriving them from the sums of squares would cause
    catastrophic cancellation for a source whose batch size grows linearly.
    """
    size_metrics_df = ledger.select(
        *RUN_KEY, "run_timestamp", size_metric().alias("metric")
    )
    sizes_df = materialize(
        deduplicate_runs(size_metrics_df).selectExpr(
            *RUN_KEY,
            "if(metric.success AND metric.value > 0, metric.value, NULL) AS size",
        )
    )
    regression_df = sizes_df.groupBy("location").agg(
        F.count("size").alias("trained_on"),
        F.expr("try_add(max(new_checkpoint), 1) AS next_checkpoint"),
        F.regr_slope("size", "new_checkpoint").alias("slope"),
        F.regr_avgx("size", "new_checkpoint").alias("mean_checkpoint"),
        F.avg("size").alias("mean_size"),
    )
    fitted_df = lookup_join(
        sizes_df,
        regression_df.filter(F.col("trained_on") >= MIN_TRAINING_RUNS),
        ["location"],
    )
    return (
        fitted_df.selectExpr(
            "*",
            "round(mean_size + slope * (next_checkpoint - mean_checkpoint), 4) AS expected_size",
            "size - mean_size - slope * (new_checkpoint - mean_checkpoint) AS residual",
        )
        .groupBy("location", "trained_on", "next_checkpoint", "expected_size")
        .agg(F.expr("round(sqrt(avg(residual * residual)), 4) AS typical_error"))
    )


def learn_suite(baseline_df: DataFrame, analyzers: Iterable[Analyzer]) -> DataFrame:
    """Build a table of thresholds from the ratios in `baseline_df`, floored to a whole percent.

    Supported analyzers are `Completeness`, `NonNegative` and `Uniqueness`.
    """
    analyzers = list(dict.fromkeys(analyzers))
    if unsupported := [
        analyzer
        for analyzer in analyzers
        if type(analyzer) not in _LEARNABLE_ANALYZERS.values()
    ]:
        raise ValueError(f"No threshold can be learned for {unsupported}")
    definitions = {
        f"{a.name} {a.instance}": {"analyzer": type(a).__name__, "columns": a.columns}
        for a in analyzers
    }
    definition_map = collection_literal(
        definitions, "map<string, struct<analyzer:string, columns:array<string>>>"
    )
    return (
        analyze(baseline_df, analyzers)
        .withColumn("definition", definition_map[F.concat_ws(" ", "name", "instance")])
        .selectExpr(
            "name",
            "instance",
            "definition.*",
            "coalesce(100 * matching_rows DIV nullif(measured_rows, 0), 0) / 100 AS threshold",
        )
    )


def apply_suite(df: DataFrame, suite: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics in a `learn_suite` table per group and report whether each ``passed``."""
    constraints = collect_bounded(suite, _MAX_CONSTRAINTS, "constraints")
    analyzers = [
        _LEARNABLE_ANALYZERS[row.analyzer](*row["columns"]) for row in constraints
    ]
    return (
        analyze(df, analyzers, by)
        .join(F.broadcast(suite), ["name", "instance"])
        .selectExpr(
            *by,
            "name",
            "instance",
            "threshold",
            "value",
            "value >= threshold AS passed",
        )
    )
