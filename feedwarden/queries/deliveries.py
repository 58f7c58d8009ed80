"""Queries on delivered user records: monitoring, diagnostics, quality gates and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.text import key_value_label
from feedwarden.operators.batches import (
    cumulative_distinct,
    cumulative_metrics,
    key_sketches,
    with_batch,
)
from feedwarden.operators.checks import Check, default_suite
from feedwarden.operators.csv_records import select_by_header
from feedwarden.operators.duplicates import find_duplicate_keys
from feedwarden.operators.ordering import preview
from feedwarden.plans.gating import BatchPublisher, quarantine_records
from feedwarden.plans.records import run_sql
from feedwarden.plans.users import union_formats, export_sorted
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import BATCH_KEY, RECORD_KEY, USER_COLUMNS
from feedwarden.sources.formats import read_table, write_and_reread
from feedwarden.workspace import new_work_folder


def _read_delivered_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "avro_users")


def union_user_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the Parquet, Avro and CSV users to a common schema and union them."""
    users_by_format = {
        "parquet": read_table(spark, sf_dir, "stored_users"),
        "avro": _read_delivered_users(spark, sf_dir),
        "csv": select_by_header(read_table(spark, sf_dir, "csv_records"), USER_COLUMNS),
    }
    return union_formats(users_by_format)


UNION_USER_FORMATS_SQL = f"""
WITH {sql.CSV_USERS_CTE}
SELECT 'parquet' AS datatype, * FROM stored_users
UNION ALL
SELECT 'avro', * EXCLUDE (location, file_name, record_no)
       REPLACE ({sql.parse_timestamp("registration_dttm")} AS registration_dttm, cc::VARCHAR AS cc)
FROM avro_users
UNION ALL
SELECT 'csv', * EXCLUDE (location, file_name)
       REPLACE ({sql.parse_timestamp("registration_dttm")} AS registration_dttm, {sql.parse_bigint("id")} AS id,
                {sql.parse_double("salary")} AS salary)
FROM csv_users"""


def cumulative_batch_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cumulative quality metrics per location as of each batch."""
    return cumulative_metrics(
        with_batch(_read_delivered_users(spark, sf_dir), "avro"), "salary", "id"
    )


CUMULATIVE_BATCH_METRICS_SQL = f"""
WITH {sql.BATCHED_CTE},
so_far AS (
    SELECT b.location, b.batch, r.batch = b.batch AS own, r.id, r.salary
    FROM (SELECT DISTINCT location, batch FROM batched) b
    JOIN batched r ON r.location = b.location AND r.batch <= b.batch),
totals AS (
    SELECT location, batch, count(*) FILTER (own) AS batch_rows, count(*) AS row_count,
           count(salary) / count(*) AS salary_completeness,
           avg(salary) FILTER (isfinite(salary)) AS mean_salary
    FROM so_far GROUP BY ALL)
SELECT totals.*, single_keys / nullif(keyed_rows, 0) AS id_uniqueness
FROM totals JOIN {sql.key_counts("so_far", ["id"], BATCH_KEY)} USING (location, batch)"""


def approx_distinct_cumulative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative distinct user count per location from stored per-batch sketches."""
    sketches = key_sketches(
        with_batch(_read_delivered_users(spark, sf_dir), "avro"), "id"
    )
    estimates = cumulative_distinct(
        write_and_reread(sketches, new_work_folder(spark, "id-sketches"))
    )
    return estimates.toDF(*BATCH_KEY, "keyed_rows", "batch_ids", "cumulative_ids")


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows, files, locations and versions per duplicate id to diagnose uniqueness failures."""
    return find_duplicate_keys(_read_delivered_users(spark, sf_dir), "id", USER_COLUMNS)


DUPLICATE_KEYS_SQL = f"""
SELECT id, count(*) AS occurrences, count(DISTINCT (location, file_name)) AS files,
       count(DISTINCT location) AS locations, count(DISTINCT ({sql.USER_SELECT_LIST})) AS versions
FROM avro_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def distinct_user_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the delivered user records across all source files."""
    return _read_delivered_users(spark, sf_dir).drop(*RECORD_KEY).distinct()


DISTINCT_USER_RECORDS_SQL = f"SELECT DISTINCT {sql.USER_SELECT_LIST} FROM avro_users"


def quarantine_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine records that fail the default suite's row-level rules and return the violations."""
    folder = new_work_folder(spark, "screened-users")
    quarantined_df = quarantine_records(
        _read_delivered_users(spark, sf_dir),
        default_suite(),
        f"{folder}/accepted",
        f"{folder}/quarantined",
    )
    return quarantined_df.select(*RECORD_KEY, "id", "broken")


QUARANTINE_FAILING_ROWS_SQL = f"""
SELECT location, file_name, record_no, id,
       list_filter(
           [if(salary < 0, 'salary is non-negative', NULL),
            {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in USER_COLUMNS)}],
           lambda rule: rule IS NOT NULL) AS broken
FROM avro_users WHERE len(broken) > 0"""


def publish_passing_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish passing batches twice to exercise idempotency; return decisions and row counts."""
    records = with_batch(_read_delivered_users(spark, sf_dir), "avro").select(
        *BATCH_KEY, *USER_COLUMNS
    )
    checks = [Check("Publishable").is_non_negative("salary").is_complete("id")]
    publisher = BatchPublisher(spark, new_work_folder(spark, "published-users"))
    for _ in range(2):
        publisher.publish(records, checks)

    published_counts = publisher.records().groupBy(*BATCH_KEY).count()
    return (
        publisher.decisions()
        .selectExpr(
            "*",
            "transform(validation, v -> v.measured_rows - v.matching_rows) AS misses",
        )
        .join(published_counts, list(BATCH_KEY), "left")
        .selectExpr(
            *BATCH_KEY,
            "row_count",
            "misses[0] AS negative_salaries",
            "misses[1] AS missing_ids",
            "published",
            "coalesce(count, 0) AS published_rows",
        )
    )


PUBLISH_PASSING_BATCHES_SQL = f"""
WITH {sql.BATCHED_CTE}
SELECT *, negative_salaries + missing_ids = 0 AS published,
       if(negative_salaries + missing_ids = 0, row_count, 0) AS published_rows
FROM (SELECT location, batch, count(*) AS row_count,
             count(*) FILTER (salary < 0) AS negative_salaries, count(*) - count(id) AS missing_ids
      FROM batched GROUP BY ALL)"""


def sql_negative_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records with a negative salary using SQL and add a human-readable label."""
    invalid_df = run_sql(
        spark,
        """SELECT location, file_name, record_no, salary AS amount, id, email
           FROM delivered_users WHERE salary < 0""",
        delivered_users=_read_delivered_users(spark, sf_dir),
    )
    label = key_value_label(F.col("id"), F.col("email"))
    return invalid_df.select(*RECORD_KEY, "amount", label.alias("label"))


SQL_NEGATIVE_SALARIES_SQL = """
SELECT location, file_name, record_no, salary AS amount,
       'Key: ' || coalesce(id::VARCHAR, 'null') || ', Value: ' || coalesce(email, 'null') AS label
FROM avro_users WHERE salary < 0"""


def sorted_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all records sorted by email, excluding the email column from the output."""
    folder = new_work_folder(spark, "sorted-export")
    sort_columns = ("email", *RECORD_KEY)
    output_columns = (*RECORD_KEY, "id")
    return export_sorted(
        _read_delivered_users(spark, sf_dir), sort_columns, output_columns, folder
    )


SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY email NULLS FIRST, location, file_name, record_no) AS position,
       location, file_name, record_no, id
FROM avro_users"""


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic preview of the 20 records with the lowest salaries."""
    projected_df = _read_delivered_users(spark, sf_dir).select(
        *RECORD_KEY, "id", "salary", "comments"
    )
    return preview(projected_df, [F.asc_nulls_last("salary"), *RECORD_KEY])


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY salary NULLS LAST, location, file_name, record_no)::INT
           AS position,
       location, file_name, record_no, id, salary, comments
FROM avro_users QUALIFY position <= 20"""
