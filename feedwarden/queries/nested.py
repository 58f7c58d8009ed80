"""Queries for profiling, flattening and validating the nested user export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.checks import Check
from feedwarden.operators.metrics import profile_columns
from feedwarden.operators.nested import (
    SEPARATOR,
    explode_collections,
    flatten,
    map_key_usage,
    widen_map,
)
from feedwarden.operators.ordering import with_row_numbers
from feedwarden.operators.verification import verify
from feedwarden.plans.nesting import (
    LETTER_MAP_COLUMN,
    nest_and_flatten,
    write_deduplicated,
)
from feedwarden.queries import sql_parts as sql
from feedwarden.schemas import RECORD_KEY, USER_COLUMNS
from feedwarden.sources.formats import read_table, write_and_reread
from feedwarden.workspace import new_work_folder

DECLARED_LETTER_KEYS = ("2", "0", "99", "10", "1")

# Maps each leaf field of the name struct to the user column that determines whether it is null.
_NAME_LEAVES = {
    "name.full": "1",
    "name.first": "first_name",
    "name.last": "last_name",
    "name.last_letters": "last_name",
    "name.components": "1",
    "name.name.full": "1",
    "name.name.first": "first_name",
    "name.name.last": "last_name",
}
_FLAT_NAME_LEAVES = [leaf.replace(".", SEPARATOR) for leaf in _NAME_LEAVES]


def _read_flattened_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten(read_table(spark, sf_dir, "nested_users"))


def discover_map_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns that expanding the letter map would produce, with their non-null counts."""
    key_usage = map_key_usage(_read_flattened_users(spark, sf_dir), LETTER_MAP_COLUMN)
    return with_row_numbers(key_usage, ["map_key"], "position").selectExpr(
        "map_key",
        "int(position) AS position",
        f"'{LETTER_MAP_COLUMN}{SEPARATOR}' || map_key AS column_name",
        "rows_with_key",
        "rows_with_value",
    )


DISCOVER_MAP_KEYS_SQL = """
SELECT key AS map_key, row_number() OVER (ORDER BY key)::INT AS position,
       'name__last_letters__' || key AS column_name, count(*) AS rows_with_key,
       count(value) AS rows_with_value
FROM (SELECT unnest(map_entries(name.last_letters), recursive := true) FROM nested_users)
GROUP BY key"""


def expand_given_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the letter map using `DECLARED_LETTER_KEYS`, so the output schema is fixed."""
    users = _read_flattened_users(spark, sf_dir).select(
        "id", "name__last", LETTER_MAP_COLUMN
    )
    return widen_map(users, LETTER_MAP_COLUMN, DECLARED_LETTER_KEYS).drop(
        LETTER_MAP_COLUMN
    )


EXPAND_GIVEN_KEYS_SQL = """
SELECT id, name.last AS name__last, letters['0'] AS name__last_letters__0,
       letters['1'] AS name__last_letters__1, letters['10'] AS name__last_letters__10,
       letters['2'] AS name__last_letters__2, letters['99'] AS name__last_letters__99
FROM (SELECT *, name.last_letters AS letters FROM nested_users)"""


def explode_name_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the name struct's array and map into long format, one row per entry."""
    collections = {
        field: F.col(f"name.{field}") for field in ("components", "last_letters")
    }
    return explode_collections(
        read_table(spark, sf_dir, "nested_users"), collections, ["id"]
    )


EXPLODE_NAME_COLLECTIONS_SQL = """
SELECT id, 'components' AS collection, unnest(range(len(name.components)))::VARCHAR AS entry_key,
       unnest(name.components) AS entry_value
FROM nested_users
UNION ALL
SELECT id, 'last_letters', unnest(map_keys(name.last_letters)),
       unnest(map_values(name.last_letters))
FROM nested_users"""


def nested_field_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the name struct's leaf fields are complete and its redundant fields match."""
    users = _read_flattened_users(spark, sf_dir)
    leaf_columns = (
        name for name in users.columns if name.startswith(f"name{SEPARATOR}")
    )
    checks = [
        Check("Fields complete").is_complete(*leaf_columns),
        Check("Names agree")
        .satisfies("last", "name__last = last_name")
        .satisfies("full", "name__full = name__name__full"),
    ]
    return (
        verify(users, checks)
        .validations()
        .selectExpr(
            "check_name",
            "constraint_metric.instance",
            "matching_rows AS compliant",
            "constraint_metric.value",
            "constraint_success",
            "check_success",
        )
    )


_LEAF_COUNTS_SQL = f"""(
    SELECT check_name, instance, compliant, compliant / nullif(row_count, 0) AS value
    FROM (SELECT 'Fields complete' AS check_name, unnest({_FLAT_NAME_LEAVES}) AS instance,
                 unnest([{", ".join(f"count({leaf})" for leaf in _NAME_LEAVES)}]) AS compliant,
                 count(*) AS row_count
          FROM nested_users
          UNION ALL
          SELECT 'Names agree', unnest(['last', 'full']),
                 unnest([count(*) FILTER (name.last = last_name),
                         count(*) FILTER (name.full = name.name.full)]), count(*)
          FROM nested_users))"""

NESTED_FIELD_CHECKS_SQL = f"FROM {sql.with_check_results(_LEAF_COUNTS_SQL)}"


def nest_flatten_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write users as nested Avro, flatten them to Parquet, and profile the stored wide table."""
    work_dir = new_work_folder(spark, "nest-and-flatten")
    users = read_table(spark, sf_dir, "avro_users").drop(*RECORD_KEY)
    flattened = nest_and_flatten(users, f"{work_dir}/nested")
    return profile_columns(write_and_reread(flattened.table, f"{work_dir}/wide")).drop(
        "data_type"
    )


NEST_FLATTEN_PROFILE_SQL = f"""
SELECT column_name, position::INT AS position, filled,
       filled / (SELECT greatest(count(*), 1) FROM avro_users) AS completeness
FROM (
    SELECT unnest({[*USER_COLUMNS, *_FLAT_NAME_LEAVES]}) AS column_name,
           unnest(range(1, 22)) AS position,
           unnest([{", ".join(f"count({c})" for c in (*USER_COLUMNS, *_NAME_LEAVES.values()))}])
               AS filled
    FROM avro_users
    UNION ALL
    SELECT 'name__last_letters__' || key, 21 + row_number() OVER (ORDER BY key), count(*)
    FROM (SELECT unnest(range(length(last_name)))::VARCHAR AS key FROM avro_users)
    GROUP BY key)"""


def distinct_nested_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the deduplicated nested users and return each row's occurrence count."""
    users = read_table(spark, sf_dir, "nested_users")
    deduplicated = write_deduplicated(
        users, new_work_folder(spark, "distinct-nested"), "parquet"
    )
    return deduplicated.selectExpr("id", "email", "name.full AS name_full", "copies")


DISTINCT_NESTED_ROWS_SQL = f"""
SELECT id, email, name.full AS name_full, count(*) AS copies
FROM nested_users
GROUP BY {sql.USER_SELECT_LIST}, name IS NULL, name.full, name.first, name.last, name.components, name.name,
         list_sort(map_entries(name.last_letters))"""
