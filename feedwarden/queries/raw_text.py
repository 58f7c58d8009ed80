"""Queries for parsing, schema inference and validation of raw CSV records and JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.checks import Check
from feedwarden.operators.csv_records import detect_header_drift, infer_batch_types
from feedwarden.operators.joins import union_labeled
from feedwarden.operators.json_lines import infer_types, parse_objects
from feedwarden.operators.nested import flatten
from feedwarden.operators.verification import verify
from feedwarden.plans.gating import quarantine_csv
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import (
    BOOK_SCHEMA,
    COLOR_SCHEMA,
    TYPED_USER_SCHEMA,
    USER_COLUMNS,
)
from feedwarden.sources.formats import read_table
from feedwarden.workspace import materialize, new_work_folder

BOOK_CHECKS = (
    Check("Sanity").has_rows().is_non_negative("price"),
    Check("Uniqueness").is_unique("id").is_unique("name"),
    Check("Fields complete").is_complete("author").is_complete("series_t"),
)


def csv_bad_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine CSV records with a field count or type mismatch, recording the reason."""
    records = read_table(spark, sf_dir, "csv_records")
    return quarantine_csv(
        records, TYPED_USER_SCHEMA, new_work_folder(spark, "csv-quarantine")
    )


def _type_mismatch_sql(name: str, parsed_expr: str) -> str:
    return f"WHEN {sql.csv_field(name)} IS NOT NULL AND {parsed_expr} IS NULL THEN '{name}'"


CSV_BAD_RECORDS_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT location, file_name, record_no,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            {_type_mismatch_sql("registration_dttm", sql.parse_timestamp(sql.csv_field("registration_dttm")))}
            {_type_mismatch_sql("id", sql.parse_bigint(sql.csv_field("id")))}
            {_type_mismatch_sql("cc", sql.parse_bigint(sql.csv_field("cc")))}
            {_type_mismatch_sql("salary", sql.parse_double(sql.csv_field("salary")))}
       END AS reason,
       record_text
FROM csv_rows WHERE reason IS NOT NULL"""


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each CSV batch's inferred column types and those of the location's previous batch."""
    return infer_batch_types(read_table(spark, sf_dir, "csv_records"))


CSV_INFER_TYPES_SQL = f"""
WITH {sql.CSV_ROWS_CTE},
cells AS (
    SELECT location, file_name, unnest(header) AS column_name, NULL AS text FROM csv_headers
    UNION ALL
    SELECT location, file_name, unnest(header), nullif(unnest(fields[:len(header)]), '')
    FROM csv_rows),
types AS (
    SELECT location, {sql.extract_batch_number("file_name", "csv")} AS batch, column_name,
           CASE count(text)
               WHEN 0 THEN 'string'
               WHEN count(try_cast({sql.parse_bigint("text")} AS INT)) THEN 'int'
               WHEN count({sql.parse_bigint("text")}) THEN 'bigint'
               WHEN count(*) FILTER (
                   regexp_full_match(text, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
               WHEN count({sql.parse_timestamp("text")}) THEN 'timestamp'
               ELSE 'string' END AS data_type
    FROM cells WHERE batch IS NOT NULL GROUP BY ALL)
SELECT *, lag(data_type) OVER (PARTITION BY location, column_name ORDER BY batch) AS previous_type
FROM types"""


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each CSV file's layout with the user schema to detect drift before loading."""
    return detect_header_drift(read_table(spark, sf_dir, "csv_records"), USER_COLUMNS)


CSV_HEADER_DRIFT_SQL = f"""
WITH {sql.CSV_ROWS_CTE},
files AS (
    SELECT location, file_name, h.header, {list(USER_COLUMNS)} AS expected,
           count(fields) AS row_count, count(*) FILTER (len(fields) <> len(h.header)) AS ragged
    FROM csv_headers h LEFT JOIN csv_rows USING (location, file_name) GROUP BY ALL)
SELECT location, file_name, [c FOR c IN expected IF NOT list_contains(header, c)] AS missing,
       [c FOR c IN header IF NOT list_contains(expected, c)] AS unexpected,
       [c FOR c IN header IF list_contains(expected, c)]
           <> [c FOR c IN expected IF list_contains(header, c)] AS reordered,
       row_count, ragged
FROM files"""


def json_infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer types for all book and color JSON paths, including sparse, nested and mixed-type ones."""
    datasets = {
        name: read_table(spark, sf_dir, name) for name in ("book_lines", "color_lines")
    }
    return infer_types(union_labeled(datasets, "dataset"), "line_text", ["dataset"])


def verify_books_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw book catalog's row count, prices, key uniqueness and completeness."""
    books = parse_objects(
        read_table(spark, sf_dir, "book_lines"), "line_text", BOOK_SCHEMA
    )
    materialized_books = materialize(
        books.select("id", "name", "author", "series_t", "price")
    )
    return verify(materialized_books, BOOK_CHECKS).brief()


_BOOK_METRICS_SQL = f"""(FROM (VALUES
    ('Sanity', '*', (SELECT count(*)::DOUBLE FROM books)),
    ('Sanity', 'price is non-negative', (SELECT {sql.compliance_ratio("coalesce(price, 0) >= 0")} FROM books)),
    ('Uniqueness', 'id', {sql.uniqueness("books", "id")}),
    ('Uniqueness', 'name', {sql.uniqueness("books", "name")}),
    ('Fields complete', 'author', (SELECT {sql.compliance_ratio("author IS NOT NULL")} FROM books)),
    ('Fields complete', 'series_t', (SELECT {sql.compliance_ratio("series_t IS NOT NULL")} FROM books))
) t(check_name, instance, value))"""

VERIFY_BOOKS_JSON_SQL = f"""
WITH books AS (
    SELECT doc->>'id' AS id, doc->>'name' AS name, doc->>'author' AS author,
           doc->>'series_t' AS series_t, try_cast((doc->'price')::VARCHAR AS DOUBLE) AS price
    FROM {sql.json_objects("book_lines")})
FROM {sql.with_check_results(_BOOK_METRICS_SQL)}"""


def flatten_colors_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the color JSON, preserving arrays and prefixing nested fields to avoid collisions."""
    lines = read_table(spark, sf_dir, "color_lines")
    return flatten(parse_objects(lines, "line_text", COLOR_SCHEMA, keep=["line_id"]))


FLATTEN_COLORS_JSON_SQL = f"""
SELECT line_id, doc->>'category' AS category, doc->>'$.code.hex' AS code__hex,
       if(json_type(doc, '$.code.rgba') = 'ARRAY', doc->'$.code.rgba', NULL)::BIGINT[]
           AS code__rgba,
       doc->>'color' AS color, doc->>'$.other.type' AS other__type, doc->>'type' AS type
FROM {sql.json_objects("color_lines")}"""
