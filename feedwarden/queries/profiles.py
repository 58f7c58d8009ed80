"""Queries for table-level and per-segment data profiling."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from feedwarden.operators.analyzers import (
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    CountDistinct,
    Mean,
    Size,
    Uniqueness,
)
from feedwarden.operators.joins import union_labeled
from feedwarden.operators.metrics import analyze, compute_correlations, profile
from feedwarden.operators.nested import describe_schema
from feedwarden.operators.text_profile import blank_text_counts
from feedwarden.plans.reviews import (
    RATING_METRICS,
    VOTE_METRICS,
    product_metrics,
    with_finite_ratings,
)
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import DELIVERED_USER_SCHEMA, MOVIE_SCHEMA, USER_COLUMNS
from feedwarden.sources.formats import read_table

PROFILED_TABLES = (
    "stored_users",
    "nested_users",
    "run_ledger",
    "reviews",
    "orders",
    "lineitem",
)
CANDIDATE_KEYS = (
    ("id",),
    ("email",),
    ("cc",),
    ("first_name", "last_name", "birthdate"),
)
USER_RULES = {
    "salary is non-negative": "COALESCE(salary, 0.0) >= 0",
    "salary is positive": "salary > 0",
    "email has at sign": "contains(email, '@')",
    "birthdate has slashes": r"birthdate RLIKE r'\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z'",
}
MOVIE_NUMERIC_COLUMNS = tuple(
    field.name for field in MOVIE_SCHEMA if isinstance(field.dataType, NumericType)
)
USER_STRING_COLUMNS = tuple(
    field.name for field in DELIVERED_USER_SCHEMA if field.dataType == StringType()
)


def schema_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the schemas of a nested, an array-heavy and a flat table, one row per field."""
    table_names = ("nested_users", "run_ledger", "movies")
    listings = {
        name: describe_schema(read_table(spark, sf_dir, name)) for name in table_names
    }
    return union_labeled(listings, "table_name")


def profile_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count and per-column completeness of each table in `PROFILED_TABLES`."""
    profiles = {
        name: profile(read_table(spark, sf_dir, name)) for name in PROFILED_TABLES
    }
    return union_labeled(profiles, "table_name").select(
        "table_name", "entity", "name", "instance", "success", "value"
    )


PROFILE_MANY_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, 'Dataset' AS entity, 'Size' AS name, '*' AS instance,
           true AS success, count(*)::DOUBLE AS value
    FROM {table}
    UNION ALL
    SELECT '{table}', 'Column', 'Completeness', column_name, row_count > 0,
           filled / greatest(row_count, 1)
    FROM {sql.non_null_counts(table)}""" for table in PROFILED_TABLES)


def profile_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute completeness per country to expose missing data that table-level metrics hide."""
    users = read_table(spark, sf_dir, "avro_users")
    return analyze(users, map(Completeness, USER_COLUMNS), ["country"]).selectExpr(
        "country",
        "instance AS column_name",
        "measured_rows AS row_count",
        "matching_rows AS filled",
        "value AS completeness",
    )


PROFILE_BY_COUNTRY_SQL = f"""
SELECT segment AS country, column_name, row_count, filled, filled / row_count AS completeness
FROM {sql.user_non_null_counts("(SELECT *, country AS segment FROM avro_users)", ["segment"])}"""


def blank_text_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much empty and whitespace-only strings inflate completeness, per location."""
    return blank_text_counts(
        read_table(spark, sf_dir, "avro_users"), USER_STRING_COLUMNS, ["location"]
    )


BLANK_TEXT_PROFILE_SQL = rf"""
SELECT location, column_name, count(*) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (text = '') AS empty_rows,
       count(*) FILTER (regexp_full_match(text, '[ \t\r\n]+')) AS blank_rows,
       count(text) / count(*) AS completeness,
       count(*) FILTER (regexp_matches(text, '[^ \t\r\n]')) / count(*) AS content_share
FROM avro_users UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(USER_STRING_COLUMNS)}))
GROUP BY ALL"""


def compliance_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of records that satisfy each rule in `USER_RULES`, per location."""
    rules = (Compliance(label, condition) for label, condition in USER_RULES.items())
    return analyze(
        read_table(spark, sf_dir, "avro_users"), rules, ["location"]
    ).selectExpr(
        "location",
        "instance",
        "measured_rows AS row_count",
        "matching_rows AS compliant",
        "value",
    )


COMPLIANCE_RULES_SQL = """
SELECT location, instance, row_count, compliant, compliant / row_count AS value
FROM (
    UNPIVOT (
        SELECT location, count(*) AS row_count,
               count(*) FILTER (salary IS NULL OR salary >= 0) AS "salary is non-negative",
               count(*) FILTER (salary > 0) AS "salary is positive",
               count(*) FILTER (email LIKE '%@%') AS "email has at sign",
               count(*) FILTER (regexp_full_match(birthdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
                   AS "birthdate has slashes"
        FROM avro_users GROUP BY ALL)
    ON COLUMNS(* EXCLUDE (location, row_count)) INTO NAME instance VALUE compliant)"""


def uniqueness_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute uniqueness and distinct counts for each of `CANDIDATE_KEYS` in the Avro users."""
    analyzers = (
        analyzer_cls(*key)
        for key in CANDIDATE_KEYS
        for analyzer_cls in (Uniqueness, CountDistinct)
    )
    metrics = analyze(read_table(spark, sf_dir, "avro_users"), analyzers)
    return metrics.groupBy(
        "instance", "entity", F.col("measured_rows").alias("keyed_rows")
    ).agg(
        F.expr(
            "bigint(max(value) FILTER (WHERE name = 'CountDistinct')) AS distinct_keys"
        ),
        F.expr("max(matching_rows) AS single_keys"),
        F.expr("every(success) AS success"),
        F.expr("max(value) FILTER (WHERE name = 'Uniqueness') AS value"),
    )


UNIQUENESS_METRICS_SQL = " UNION ALL ".join(f"""
    SELECT '{",".join(key)}' AS instance, if({len(key)} = 1, 'Column', 'Multicolumn') AS entity, *,
           keyed_rows > 0 AS success, single_keys / greatest(keyed_rows, 1) AS value
    FROM {sql.key_counts("avro_users", key)}""" for key in CANDIDATE_KEYS)


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact distinct count of every user column in a single scan."""
    users = read_table(spark, sf_dir, "avro_users")
    return analyze(users, map(CountDistinct, USER_COLUMNS)).selectExpr(
        "instance AS column_name",
        "measured_rows AS filled",
        "bigint(value) AS distinct_values",
    )


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS filled,
               count(DISTINCT {name}) AS distinct_values FROM avro_users"""
    for name in USER_COLUMNS
)


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each user column's distinct count per location, without shuffling raw values."""
    users = read_table(spark, sf_dir, "avro_users")
    return analyze(
        users, map(ApproxCountDistinct, USER_COLUMNS), ["location"]
    ).selectExpr(
        "location",
        "instance AS column_name",
        "measured_rows AS filled",
        "bigint(value) AS estimate",
    )


def means_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of every numeric movie column, per genre."""
    movies = read_table(spark, sf_dir, "movies")
    return analyze(
        movies, map(Mean, MOVIE_NUMERIC_COLUMNS), ["major_genre"]
    ).selectExpr(
        "major_genre", "instance", "measured_rows AS filled", "success", "value"
    )


MEANS_BY_GENRE_SQL = " UNION ALL ".join(
    f"""SELECT major_genre, '{name}' AS instance, count({name}) AS filled,
               count({name}) > 0 AS success, coalesce(avg({name}), 0) AS value
        FROM movies GROUP BY ALL""" for name in MOVIE_NUMERIC_COLUMNS
)


def _correlation_sql(x: str, y: str) -> str:
    has_variance_sql = "count(DISTINCT {}) FILTER ({} IS NOT NULL) > 1".format
    return f"if({has_variance_sql(x, y)} AND {has_variance_sql(y, x)}, corr({x}, {y}), NULL)"


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate every pair of numeric movie columns over the rows where both are non-null."""
    return compute_correlations(
        read_table(spark, sf_dir, "movies"), MOVIE_NUMERIC_COLUMNS
    ).selectExpr(
        "instance", "measured_rows AS pairs", "success", "round(value, 9) AS value"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
    SELECT '{x},{y}' AS instance, pairs, r IS NOT NULL AS success, round(coalesce(r, 0), 9) AS value
    FROM (SELECT regr_count({x}, {y})::BIGINT AS pairs, {_correlation_sql(x, y)} AS r
          FROM movies)""" for x, y in combinations(MOVIE_NUMERIC_COLUMNS, 2))


def analysis_failed_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run valid and invalid analyzers together, reporting failed metrics as rows with a cause."""
    movies = read_table(spark, sf_dir, "movies")
    analyzers = (
        Size(),
        Completeness("us_dvd_sales"),
        Mean("us_dvd_sales"),
        Uniqueness("us_dvd_sales"),
        Correlation("us_dvd_sales", "us_gross"),
        Mean("title"),
        Completeness("review_id"),
    )
    scopes = {"all": "true", "unsold": "us_dvd_sales IS NULL", "none": "false"}
    results = {
        scope: analyze(movies.filter(condition), analyzers)
        for scope, condition in scopes.items()
    }
    return union_labeled(results, "scope").select(
        "scope", "name", "instance", "success", "value", "cause"
    )


_SCOPE_METRICS_SQL = f"""
    SELECT unnest(['Size', 'Completeness', 'Mean', 'Uniqueness', 'Correlation', 'Mean',
                   'Completeness']) AS name,
           unnest(['*', 'us_dvd_sales', 'us_dvd_sales', 'us_dvd_sales', 'us_dvd_sales,us_gross',
                   'title', 'review_id']) AS instance,
           unnest([count(*), {sql.compliance_ratio("us_dvd_sales IS NOT NULL")}, avg(us_dvd_sales),
                   {sql.uniqueness("scoped", "us_dvd_sales")},
                   {_correlation_sql("us_dvd_sales", "us_gross")}, NULL, NULL]) AS measured,
           unnest([NULL, 'No rows to measure.', 'There are no values, or some aren''t finite.',
                   'No row has a value for the key.',
                   'There are under two pairs, or a column is constant or not finite.',
                   'Mean can''t be taken from title, a string column.',
                   'The input has no column review_id.']) AS why
    FROM scoped"""

ANALYSIS_FAILED_METRICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, name, instance, measured IS NOT NULL AS success,
           coalesce(measured, 0) AS value, if(measured IS NULL, why, NULL) AS cause
    FROM (WITH scoped AS (FROM movies WHERE {condition}) {_SCOPE_METRICS_SQL})"""
    for scope, condition in (
        ("all", "true"),
        ("unsold", "us_dvd_sales IS NULL"),
        ("none", "false"),
    )
)

_FINITE_REVIEWS_SQL = """(
    SELECT * REPLACE (if(isfinite(star_rating), star_rating, NULL) AS star_rating) FROM reviews)"""


def review_metrics_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-product size, completeness, mean rating, top-rating ratio and vote correlations."""
    metrics = product_metrics(read_table(spark, sf_dir, "reviews"))
    return metrics.withColumns({name: F.round(name, 9) for name in VOTE_METRICS})


REVIEW_METRICS_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS row_count, count(review_id) / count(*) AS id_completeness,
       avg(star_rating) AS mean_rating, {sql.compliance_ratio("star_rating >= 4")} AS top_share,
       round({_correlation_sql("total_votes", "star_rating")}, 9) AS votes_rating_corr,
       round({_correlation_sql("total_votes", "helpful_votes")}, 9) AS votes_helpful_corr
FROM {_FINITE_REVIEWS_SQL} GROUP BY product_id"""


def review_analysis_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the successful review metrics, with the approximate count in a separate column."""
    reviews = with_finite_ratings(read_table(spark, sf_dir, "reviews"))
    approx_distinct = ApproxCountDistinct("review_id")
    metrics = analyze(
        reviews, (Size(), *(RATING_METRICS | VOTE_METRICS).values(), approx_distinct)
    )
    is_estimate = F.col("name") == approx_distinct.name
    return metrics.filter("success").select(
        "entity",
        "name",
        "instance",
        F.when(~is_estimate, F.col("value")).alias("value"),
        F.when(is_estimate, F.col("value")).alias("estimate"),
    )
