"""Queries that run data quality checks on tables, files and batches."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.results import (
    count_failed_constraints,
    overall_status,
    row_count,
)
from feedwarden.operators.analyzers import Completeness, NonNegative, Uniqueness
from feedwarden.operators.batches import with_batch
from feedwarden.operators.checks import Check, Level, default_suite
from feedwarden.operators.joins import union_labeled
from feedwarden.operators.verification import verify
from feedwarden.plans.expectations import apply_suite, learn_suite
from feedwarden.plans.quality import MOVIE_CHECKS, ResultArchive
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import BATCH_KEY, FILE_KEY, USER_COLUMNS
from feedwarden.sources.formats import read_table, write_and_reread
from feedwarden.workspace import new_work_folder

WAREHOUSE_AMOUNT_COLUMNS = {
    "customer": "c_acctbal",
    "orders": "o_totalprice",
    "lineitem": "l_extendedprice",
}
USER_KEYS = ("id", "email")


def default_suite_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the default suite on the stored users and return detailed results per constraint."""
    verification = verify(read_table(spark, sf_dir, "stored_users"), default_suite())
    return verification.validations().selectExpr(
        "* EXCEPT (constraint_metric, measured_rows, matching_rows)",
        "constraint_metric.entity",
        "constraint_metric.name",
        "constraint_metric.instance",
        "constraint_metric.success AS metric_success",
        "constraint_metric.value",
    )


_FAILURE_MESSAGE_SQL = (
    "'Value: ' || value || ' does not meet the constraint requirement!'"
)

DEFAULT_SUITE_ROWS_SQL = f"""
WITH judged AS (
    SELECT *, instance = '*' OR EXISTS (FROM stored_users) AS metric_success,
           CASE check_name WHEN 'Size nonzero' THEN 'Size' WHEN 'Salary positive' THEN 'Compliance'
                ELSE 'Completeness' END AS name
    FROM {sql.with_check_results(sql.default_suite_metrics("stored_users", "salary"))})
SELECT check_name, 'Error' AS check_level, check_success,
       name || 'Constraint(' || name || '(' || CASE name WHEN 'Size' THEN ''
           WHEN 'Compliance' THEN instance || ',COALESCE(salary, 0.0) >= 0,'
           ELSE instance || ',' END || 'None))' AS constraint_name,
       constraint_success,
       CASE WHEN NOT metric_success THEN 'No rows to measure.'
            WHEN NOT constraint_success THEN {_FAILURE_MESSAGE_SQL} END AS constraint_message,
       if(name = 'Size', 'Dataset', 'Column') AS entity, name, instance, metric_success, value
FROM judged"""


def warehouse_load_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each warehouse table for loading, using the default suite on its amount column."""

    def verify_table(table: str, amount_col: str) -> DataFrame:
        verification = verify(
            read_table(spark, sf_dir, table), default_suite(amount_col)
        )
        return verification.brief(fit_to_load=overall_status() == "Success")

    results = {
        table: verify_table(table, amount_col)
        for table, amount_col in WAREHOUSE_AMOUNT_COLUMNS.items()
    }
    return union_labeled(results, "table_name")


WAREHOUSE_LOAD_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *, bool_and(constraint_success) OVER () AS fit_to_load
        FROM {sql.with_check_results(sql.default_suite_metrics(table, amount_col))}"""
    for table, amount_col in WAREHOUSE_AMOUNT_COLUMNS.items()
)


def movies_check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movie check report, with a status and a message for each constraint."""
    report = verify(read_table(spark, sf_dir, "movies"), MOVIE_CHECKS).report()
    return report.drop("name", "instance", "value")


_MOVIE_METRICS_SQL = f"""(
    SELECT *, value IS NOT NULL AS computed FROM (VALUES
        ('Sanity', 'Size', '*', 'None', (SELECT count(*)::DOUBLE FROM movies)),
        ('Sanity', 'Compliance', 'us_dvd_sales is non-negative',
         'us_dvd_sales is non-negative,COALESCE(us_dvd_sales, 0.0) >= 0,None',
         (SELECT {sql.compliance_ratio("coalesce(us_dvd_sales, 0) >= 0")} FROM movies)),
        ('Uniqueness', 'Uniqueness', 'title', 'List(title),None',
         {sql.uniqueness("movies", "title")}),
        ('Uniqueness', 'Uniqueness', 'us_dvd_sales', 'List(us_dvd_sales),None',
         {sql.uniqueness("movies", "us_dvd_sales")})
    ) t(check_name, name, instance, arguments, value))"""

MOVIE_CHECK_RESULTS_CTE = f"""movie_verdicts AS (
    SELECT *, if(constraint_success, 'Success', 'Failure') AS constraint_status,
           if(check_success, 'Success', 'Error') AS check_status
    FROM {sql.with_check_results(_MOVIE_METRICS_SQL)}),
movie_profile AS (
    SELECT 'Size' AS name, '*' AS instance, count(*)::DOUBLE AS value FROM movies
    UNION ALL
    SELECT 'Completeness', column_name, filled / nullif(row_count, 0)
    FROM {sql.non_null_counts("movies")})"""

MOVIES_CHECK_REPORT_SQL = f"""
WITH {MOVIE_CHECK_RESULTS_CTE}
SELECT check_name, 'Error' AS check_level, check_status,
       name || 'Constraint(' || name || '(' || arguments || '))' AS constraint_name,
       constraint_status,
       CASE WHEN constraint_success THEN NULL WHEN computed THEN {_FAILURE_MESSAGE_SQL}
            WHEN name = 'Uniqueness' THEN 'No row has a value for the key.'
            ELSE 'No rows to measure.' END AS constraint_message
FROM movie_verdicts"""


def movies_results_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify the movies twice, archiving each run, and return the three archived datasets."""
    movies = read_table(spark, sf_dir, "movies")
    archive = ResultArchive(spark, new_work_folder(spark, "movie-results"))
    for _ in range(2):
        archive.append(verify(movies, MOVIE_CHECKS, with_profile=True))

    metric_exprs = ("name", "instance", "value", "string(NULL) AS status")
    result_exprs = (
        "check_name AS name",
        "instance",
        "double(NULL) AS value",
        "constraint_status status",
    )
    projections = {
        "metrics": metric_exprs,
        "verifications": metric_exprs,
        "checkresults": result_exprs,
    }
    archived_dfs = {
        dataset: archive.read(dataset).selectExpr(*exprs)
        for dataset, exprs in projections.items()
    }
    return union_labeled(archived_dfs, "dataset")


MOVIES_RESULTS_JOB_SQL = f"""
WITH {MOVIE_CHECK_RESULTS_CTE},
one_run AS (
    SELECT 'metrics' AS dataset, name, instance, value, NULL::VARCHAR AS status
    FROM movie_profile WHERE value IS NOT NULL
    UNION ALL SELECT 'verifications', name, instance, value, NULL FROM movie_verdicts WHERE computed
    UNION ALL SELECT 'checkresults', check_name, instance, NULL, constraint_status
    FROM movie_verdicts)
FROM one_run UNION ALL FROM one_run"""


def verification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated metrics of two overlapping checks on the reviews."""
    checks = [
        Check("Keys").has_rows().is_complete("review_id").is_unique("review_id"),
        Check("Votes")
        .has_rows()
        .is_complete("review_id")
        .is_non_negative("total_votes")
        .is_non_negative("salary"),
    ]
    metrics = verify(read_table(spark, sf_dir, "reviews"), checks).metrics()
    return metrics.select("entity", "name", "instance", "value")


VERIFICATION_METRICS_SQL = f"""
FROM (VALUES
    ('Dataset', 'Size', '*', (SELECT count(*)::DOUBLE FROM reviews)),
    ('Column', 'Completeness', 'review_id',
     (SELECT {sql.compliance_ratio("review_id IS NOT NULL")} FROM reviews)),
    ('Column', 'Uniqueness', 'review_id', {sql.uniqueness("reviews", "review_id")}),
    ('Column', 'Compliance', 'total_votes is non-negative',
     (SELECT {sql.compliance_ratio("coalesce(total_votes, 0) >= 0")} FROM reviews))
) t(entity, name, instance, value)
WHERE value IS NOT NULL"""


def overall_status_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one status per delivered file. Negative salaries are errors; nulls are warnings."""
    records = read_table(spark, sf_dir, "avro_users").drop("record_no")
    checks = [
        Check("Salary positive", Level.ERROR).is_non_negative("salary"),
        Check("Fields complete", Level.WARNING).is_complete_everywhere(),
    ]
    return verify(records, checks, FILE_KEY).summary.select(
        *FILE_KEY,
        row_count("profile").alias("row_count"),
        count_failed_constraints(level=Level.ERROR).alias("failed_errors"),
        count_failed_constraints(level=Level.WARNING).alias("failed_warnings"),
        overall_status().alias("status"),
    )


OVERALL_STATUS_BY_FILE_SQL = f"""
SELECT *, CASE WHEN failed_errors > 0 THEN 'Error' WHEN failed_warnings > 0 THEN 'Warning'
               ELSE 'Success' END AS status
FROM (
    SELECT location, file_name, count(*) AS row_count,
           (count(*) FILTER (salary < 0) > 0)::INT AS failed_errors,
           {" + ".join(f"(count({c}) < count(*))::INT" for c in USER_COLUMNS)} AS failed_warnings
    FROM avro_users GROUP BY ALL)"""


def unique_keys_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that ids and email addresses are unique within each delivered batch."""
    records = with_batch(read_table(spark, sf_dir, "avro_users"), "avro")
    check = Check("Uniqueness").is_unique("id").is_unique("email")
    return (
        verify(records, [check], BATCH_KEY)
        .validations()
        .selectExpr(
            *BATCH_KEY,
            "constraint_metric.instance",
            "measured_rows AS keyed_rows",
            "constraint_metric.value",
            "constraint_success",
            "check_success",
        )
    )


_BATCH_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT location, batch, '{key}' AS instance, keyed_rows,
               single_keys / greatest(keyed_rows, 1) AS value
        FROM {sql.key_counts("batched", [key], BATCH_KEY)}""" for key in USER_KEYS
)

UNIQUE_KEYS_BY_BATCH_SQL = f"""
WITH {sql.BATCHED_CTE}
SELECT *, value = 1 AS constraint_success,
       bool_and(value = 1) OVER (PARTITION BY location, batch) AS check_success
FROM ({_BATCH_KEY_COUNTS_SQL})"""


def learn_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn thresholds from the stored users and validate each sender's deliveries against them."""
    analyzers = (
        *map(Completeness, USER_COLUMNS),
        *map(Uniqueness, USER_KEYS),
        NonNegative("salary"),
    )
    learned_suite = learn_suite(read_table(spark, sf_dir, "stored_users"), analyzers)
    suite = write_and_reread(learned_suite, new_work_folder(spark, "learned-suite"))
    return apply_suite(read_table(spark, sf_dir, "avro_users"), suite, ["location"])


_LEARNED_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT location, 'Uniqueness', '{key}', single_keys, greatest(keyed_rows, 1)
        FROM {sql.key_counts("users", [key], ["location"])}""" for key in USER_KEYS
)

LEARN_CONSTRAINTS_SQL = f"""
WITH users AS (
    SELECT location, {sql.USER_SELECT_LIST} FROM avro_users
    UNION ALL SELECT NULL, * REPLACE (registration_dttm::VARCHAR AS registration_dttm)
    FROM stored_users),
fractions AS (
    SELECT location, 'Completeness' AS name, column_name AS instance, filled AS hits,
           row_count AS total
    FROM {sql.non_null_counts("users", ["location"], "* EXCLUDE (location)")}
    UNION ALL
    SELECT location, 'Compliance', 'salary is non-negative',
           count(*) FILTER (coalesce(salary, 0) >= 0), count(*)
    FROM users GROUP BY ALL
    UNION ALL {_LEARNED_KEY_COUNTS_SQL}),
learned AS (
    SELECT name, instance, 100 * hits // total AS points FROM fractions WHERE location IS NULL)
SELECT location, name, instance, coalesce(points, 0) / 100 AS threshold, hits / total AS value,
       100 * hits >= coalesce(points, 0) * total AS passed
FROM fractions LEFT JOIN learned USING (name, instance)
WHERE location IS NOT NULL"""
