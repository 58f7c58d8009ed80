"""Queries for trend analysis, anomaly detection and forecasting over the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.checks import AMOUNT_CHECK
from feedwarden.plans import history
from feedwarden.plans.expectations import check_latest_runs, forecast_sizes
from feedwarden.plans.failure_risk import predict_latest_runs, predict_next_batches
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.formats import read_table
from feedwarden.workspace import new_work_folder

_RUN_METRICS_CTE = f"""{sql.RUNS_CTE},
run_metrics AS (
    SELECT location, datatype, new_checkpoint, run_timestamp,
           max(new_checkpoint) OVER (PARTITION BY location) AS last_checkpoint,
           [m.value FOR m IN metrics IF m.name = 'Size'][1] AS size,
           unnest(metrics, recursive := true)
    FROM runs)"""


def _read_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "run_ledger")


def metric_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each computed metric as a time series, with the previous value on every row."""
    return history.metric_series(_read_ledger(spark, sf_dir))


METRIC_HISTORY_SQL = f"""
WITH {_RUN_METRICS_CTE}
SELECT location, new_checkpoint, name, instance, entity, run_timestamp, value,
       lag(new_checkpoint) OVER series AS previous_checkpoint,
       lag(value) OVER series AS previous_value
FROM run_metrics WHERE success
WINDOW series AS (PARTITION BY location, name, instance ORDER BY new_checkpoint)"""


def constraint_failure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each constraint's failure rate and number of failing locations, per file format."""
    return history.failure_rates(_read_ledger(spark, sf_dir))


CONSTRAINT_FAILURE_RATES_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT datatype, v.check_name, v.constraint_name, count(*) AS runs,
       count(*) FILTER (NOT v.constraint_success) AS failures,
       {sql.compliance_ratio("NOT v.constraint_success")} AS failure_rate,
       count(*) FILTER (NOT v.constraint_success AND v.constraint_metric.success IS NOT TRUE)
           AS uncomputed,
       count(DISTINCT location) FILTER (NOT v.constraint_success) AS failing_locations,
       min(v.constraint_metric.value)
           FILTER (NOT v.constraint_success AND v.constraint_metric.success) AS worst_value
FROM (SELECT location, datatype, unnest(validation) AS v FROM runs)
GROUP BY ALL"""


def failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents, with start, run count and recovery time."""
    return history.incidents(_read_ledger(spark, sf_dir))


FAILURE_STREAKS_SQL = f"""
WITH {sql.RUNS_CTE},
outcomes AS (
    SELECT location, v.check_name, new_checkpoint, run_timestamp,
           bool_and(v.check_success) AS passed
    FROM (SELECT location, new_checkpoint, run_timestamp, unnest(validation) AS v FROM runs)
    GROUP BY ALL),
numbered AS (
    SELECT *, sum(passed::INT) OVER series AS passes, lead(run_timestamp) OVER series AS next_run
    FROM outcomes WINDOW series AS (PARTITION BY location, check_name ORDER BY new_checkpoint))
SELECT location, check_name, min(new_checkpoint) AS first_checkpoint,
       max(new_checkpoint) AS last_checkpoint, count(*) AS runs,
       first(run_timestamp ORDER BY new_checkpoint) AS started_at,
       last(next_run ORDER BY new_checkpoint) AS recovered_at
FROM numbered WHERE NOT passed GROUP BY location, check_name, passes"""


def monthly_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute completeness per format, month and column, weighted by batch size."""
    return history.completeness_by_month(_read_ledger(spark, sf_dir))


MONTHLY_COMPLETENESS_SQL = f"""
WITH {_RUN_METRICS_CTE}
SELECT datatype, strftime(make_timestamp(epoch_us(run_timestamp)), '%Y-%m') AS run_month, instance,
       count(*) AS runs, sum(size) AS row_count, sum(value * size) / sum(size) AS completeness,
       min(value) AS lowest
FROM run_metrics WHERE name = 'Completeness' AND success AND size > 0
GROUP BY ALL"""


def ledger_schema_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect added and removed columns, which a suite built from the incoming schema would miss."""
    return history.schema_changes(_read_ledger(spark, sf_dir))


LEDGER_SCHEMA_CHANGES_SQL = f"""
WITH {sql.RUNS_CTE},
pairs AS (
    SELECT *, lag(names) OVER chain AS names_before,
           lag(new_checkpoint) OVER chain AS previous_checkpoint
    FROM (SELECT location, new_checkpoint, run_timestamp,
                 [m.instance FOR m IN metrics IF m.name = 'Completeness'] AS names
          FROM runs)
    WINDOW chain AS (PARTITION BY location ORDER BY new_checkpoint))
SELECT location, new_checkpoint, column_name,
       if(list_contains(names, column_name), 'added', 'removed') AS change, previous_checkpoint,
       run_timestamp
FROM (SELECT *, unnest(list_distinct(names || names_before)) AS column_name FROM pairs)
WHERE list_contains(names, column_name) <> list_contains(names_before, column_name)"""


def learn_metric_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag anomalies in each location's latest metrics using bounds learned from its history."""
    results = check_latest_runs(
        _read_ledger(spark, sf_dir), new_work_folder(spark, "metric-bounds")
    )
    bound_columns = ("trained_on", "expected", "lower_bound", "upper_bound")
    return results.select(
        *history.METRIC_KEY, "new_checkpoint", *bound_columns, "value", "anomalous"
    )


LEARN_METRIC_BOUNDS_SQL = f"""
WITH {_RUN_METRICS_CTE},
bounds AS (
    SELECT location, name, instance, count(*) AS trained_on, avg(value) AS expected,
           avg(value) - 3 * stddev_samp(value) AS lower_bound,
           avg(value) + 3 * stddev_samp(value) AS upper_bound
    FROM run_metrics WHERE success AND new_checkpoint < last_checkpoint
    GROUP BY ALL HAVING count(*) >= 5)
SELECT location, name, instance, new_checkpoint, trained_on, expected, lower_bound, upper_bound,
       value, value NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9 AS anomalous
FROM run_metrics JOIN bounds USING (location, name, instance)
WHERE success AND new_checkpoint = last_checkpoint"""


def forecast_batch_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each location's next batch size and report the RMSE of the fit."""
    return forecast_sizes(_read_ledger(spark, sf_dir))


FORECAST_BATCH_SIZE_SQL = f"""
WITH {_RUN_METRICS_CTE},
fitted AS (
    SELECT *, regr_slope(size, new_checkpoint) OVER (PARTITION BY location) AS slope,
           regr_intercept(size, new_checkpoint) OVER (PARTITION BY location) AS intercept
    FROM run_metrics WHERE name = 'Size' AND success AND size > 0)
SELECT location, count(*) AS trained_on, max(last_checkpoint) + 1 AS next_checkpoint,
       round(max(intercept + slope * (last_checkpoint + 1)), 4) AS expected_size,
       round(sqrt(avg((size - intercept - slope * new_checkpoint) ** 2)), 4) AS typical_error
FROM fitted GROUP BY location HAVING count(*) >= 5"""


def predict_check_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each location's latest batch fails the salary check.

    Predictions use only earlier runs.
    """
    model_dir = new_work_folder(spark, "failure-model")
    return predict_latest_runs(_read_ledger(spark, sf_dir), AMOUNT_CHECK, model_dir)


def next_batch_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each location's next batch fails the salary check."""
    return predict_next_batches(_read_ledger(spark, sf_dir), AMOUNT_CHECK)
