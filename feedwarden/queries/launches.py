"""Queries for planning validation runs and maintaining the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.results import count_failed_constraints
from feedwarden.operators.ordering import latest_per_key, rank_newest_first
from feedwarden.plans.cursors import backlog, cursors, manifest, missed, next_batches
from feedwarden.plans.late_files import CorrectedMetrics
from feedwarden.plans.ledger import audit, flat_validations
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import FEED_SCHEMA, METRIC_SCHEMA, USER_COLUMNS
from feedwarden.sources.formats import read_table
from feedwarden.workspace import new_work_folder

_MANIFEST_CTE = f"""manifest AS (
    SELECT *, regexp_extract(path, '[.](csv|avro)$', 1) AS datatype,
           try_cast({sql.extract_batch_number("path")} AS INT) AS batch
    FROM file_listing WHERE size_bytes > 0 AND datatype <> '')"""
_FAILED_CONSTRAINT_COUNT_SQL = (
    "len([v FOR v IN validation IF NOT v.constraint_success])::INT"
)


def _read_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "run_ledger")


def _load_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return manifest(read_table(spark, sf_dir, "file_listing"))


def _load_cursors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cursors(_read_ledger(spark, sf_dir), read_table(spark, sf_dir, "feeds"))


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data files in the storage listing, with their formats and batch numbers."""
    return _load_manifest(spark, sf_dir).select(
        "path", "location", "datatype", "batch", "size_bytes", "in_format_folder"
    )


FILE_MANIFEST_SQL = f"""
WITH {_MANIFEST_CTE}
SELECT path, location, datatype, batch, size_bytes,
       starts_with(path, location || '/' || datatype || '/') AS in_format_folder
FROM manifest"""


def plan_next_launch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next batch to validate for every known location."""
    return next_batches(
        _load_cursors(spark, sf_dir), _load_manifest(spark, sf_dir)
    ).select(
        *FEED_SCHEMA.names,
        "checkpoint",
        "new_checkpoint",
        "last_run",
        "input_files",
        "input_num",
    )


PLAN_NEXT_LAUNCH_SQL = f"""
WITH {sql.CURSORS_CTE}, {_MANIFEST_CTE}
SELECT *, len(input_files)::INT AS input_num
FROM (
    SELECT c.*, c.checkpoint + 1 AS new_checkpoint,
           (SELECT coalesce(max(run_timestamp), to_timestamp(0)) FROM run_ledger r
            WHERE r.location = c.location AND r.new_checkpoint = c.checkpoint) AS last_run,
           (SELECT coalesce(list(path ORDER BY path), []) FROM manifest m
            WHERE (m.location, m.datatype) = (c.location, c.datatype)
              AND m.batch = c.checkpoint + 1) AS input_files
    FROM cursors c)"""


def backlog_and_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the batches ready for validation and those blocked by a gap, per location."""
    return backlog(_load_cursors(spark, sf_dir), _load_manifest(spark, sf_dir))


BACKLOG_AND_GAPS_SQL = f"""
WITH {sql.CURSORS_CTE}, {_MANIFEST_CTE},
waiting AS (
    SELECT location, batch, size_bytes, modified_at
    FROM cursors JOIN manifest USING (location, datatype) WHERE batch > checkpoint),
gaps AS (
    SELECT location, min(number) AS first_missing
    FROM ((SELECT location, checkpoint::BIGINT + 1 AS number FROM cursors
           UNION SELECT location, batch::BIGINT + 1 FROM waiting)
          EXCEPT SELECT location, batch FROM waiting)
    GROUP BY ALL)
SELECT location, checkpoint, first_missing,
       count(DISTINCT batch) FILTER (batch < first_missing) AS ready_batches,
       coalesce(sum(size_bytes) FILTER (batch < first_missing), 0)::BIGINT AS ready_bytes,
       count(DISTINCT batch) FILTER (batch > first_missing) AS blocked_batches,
       min(modified_at) FILTER (batch > first_missing) AS blocked_since
FROM cursors JOIN gaps USING (location) LEFT JOIN waiting USING (location)
GROUP BY location, checkpoint, first_missing"""


def missed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return files missing from the ledger that no future run will process, with the reason."""
    return missed(_read_ledger(spark, sf_dir), _load_manifest(spark, sf_dir))


MISSED_FILES_SQL = f"""
WITH {_MANIFEST_CTE}
SELECT *, CASE WHEN validated_at IS NULL THEN 'no_run' WHEN modified_at > validated_at THEN 'late'
               ELSE 'overlooked' END AS reason
FROM (
    SELECT path, location, batch, modified_at,
           (SELECT max(run_timestamp) FROM run_ledger r
            WHERE r.location = m.location AND r.new_checkpoint = m.batch) AS validated_at
    FROM manifest m
    ANTI JOIN (SELECT location, unnest(input_files) AS path FROM run_ledger) USING (location, path)
    WHERE batch BETWEEN 1 AND (SELECT max(new_checkpoint) FROM run_ledger r
                               WHERE r.location = m.location AND r.datatype = m.datatype))"""


def merge_late_file_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the old and new values of recorded metrics affected by late-arriving Avro files."""
    corrected_metrics = CorrectedMetrics(
        spark, new_work_folder(spark, "corrected-metrics")
    )
    records = read_table(spark, sf_dir, "avro_users")
    corrected_metrics.merge(_read_ledger(spark, sf_dir), records, USER_COLUMNS, "avro")
    return corrected_metrics.read().filter("late_rows > 0")


MERGE_LATE_FILE_METRICS_SQL = f"""
WITH {sql.RUNS_CTE}, {sql.BATCHED_CTE},
late AS (
    SELECT b.*, r.new_checkpoint
    FROM batched b JOIN runs r ON r.location = b.location AND r.new_checkpoint = b.batch
    WHERE NOT list_contains(r.input_files, b.location || '/' || b.file_name)),
added AS (
    FROM {sql.user_non_null_counts("late", ["location", "new_checkpoint"])}
    UNION ALL SELECT location, new_checkpoint, count(*), '*', NULL FROM late GROUP BY ALL),
stored AS (
    SELECT location, new_checkpoint, [m.value FOR m IN metrics IF m.name = 'Size'][1] AS size,
           unnest(metrics, recursive := true)
    FROM runs)
SELECT location, new_checkpoint, name, instance, row_count AS late_rows, value AS old_value,
       if(instance = '*', size + row_count, (value * size + filled) / (size + row_count))
           AS new_value
FROM stored JOIN added USING (location, new_checkpoint) WHERE instance = column_name"""


def flatten_ledger_validations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the ledger's validation arrays into a flat table."""
    return flat_validations(_read_ledger(spark, sf_dir))


FLATTEN_LEDGER_VALIDATIONS_SQL = f"""
SELECT * EXCLUDE (constraint_metric),
       {", ".join(f"constraint_metric.{c} AS constraint_metric__{c}" for c in METRIC_SCHEMA.names)}
FROM (SELECT location, new_checkpoint, run_timestamp, unnest(validation, max_depth := 2)
      FROM run_ledger)"""


def ledger_latest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest ledger rows for each location, including ties."""
    output_columns = (
        "location",
        "run_timestamp",
        "checkpoint",
        "new_checkpoint",
        "input_files",
    )
    ledger = _read_ledger(spark, sf_dir).select(
        *output_columns, count_failed_constraints().alias("failed_constraints")
    )
    return latest_per_key(ledger, ["location"], "run_timestamp")


LEDGER_LATEST_ROWS_SQL = f"""
SELECT location, run_timestamp, checkpoint, new_checkpoint, input_files,
       {_FAILED_CONSTRAINT_COUNT_SQL} AS failed_constraints
FROM run_ledger
QUALIFY rank() OVER (PARTITION BY location ORDER BY run_timestamp DESC) = 1"""


def ledger_launch_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each location's ledger rows by run timestamp, newest first, for retention rules."""
    output_columns = ("location", "run_timestamp", "new_checkpoint")
    ledger = _read_ledger(spark, sf_dir).select(
        *output_columns, (count_failed_constraints() == 0).alias("passed")
    )
    ranked = rank_newest_first(ledger, ["location"], "run_timestamp", "launch_rank")
    return ranked.select(*output_columns, F.col("launch_rank").cast("int"), "passed")


LEDGER_LAUNCH_RANKS_SQL = f"""
SELECT location, run_timestamp, new_checkpoint,
       dense_rank() OVER (PARTITION BY location ORDER BY run_timestamp DESC)::INT AS launch_rank,
       {_FAILED_CONSTRAINT_COUNT_SQL} = 0 AS passed
FROM run_ledger"""


def ledger_chain_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the ledger for duplicates, reruns, checkpoint gaps and out-of-order timestamps."""
    return audit(_read_ledger(spark, sf_dir))


LEDGER_CHAIN_AUDIT_SQL = """
WITH batches AS (
    SELECT location, new_checkpoint, count(*) AS ledger_rows,
           count(DISTINCT run_timestamp) AS launches, min(run_timestamp) AS first_run,
           lag(new_checkpoint) OVER chain AS previous_checkpoint,
           lag(min(run_timestamp)) OVER chain AS previous_run
    FROM run_ledger GROUP BY location, new_checkpoint
    WINDOW chain AS (PARTITION BY location ORDER BY new_checkpoint))
SELECT location, new_checkpoint, finding, ledger_rows, previous_checkpoint
FROM (SELECT *, unnest(['repeated', 'rerun', 'gap', 'clock']) AS finding,
             unnest([ledger_rows > launches, launches > 1,
                     new_checkpoint - coalesce(previous_checkpoint, 0) > 1,
                     first_run <= previous_run]) AS applies
      FROM batches)
WHERE applies"""
