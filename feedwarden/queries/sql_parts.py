"""DuckDB SQL fragments shared by the queries' ``_SQL`` constants."""

from collections.abc import Sequence

from feedwarden.schemas import USER_COLUMNS

USER_SELECT_LIST = ", ".join(USER_COLUMNS)

RUNS_CTE = """runs AS (
    SELECT * FROM run_ledger
    QUALIFY row_number() OVER (
        PARTITION BY location, new_checkpoint ORDER BY run_timestamp DESC) = 1)"""

CURSORS_CTE = """cursors AS (
    SELECT location, datatype, validation_type, max(new_checkpoint) AS checkpoint
    FROM (SELECT location, datatype, validation_type, new_checkpoint FROM run_ledger
          UNION ALL SELECT location, datatype, validation_type, 0 FROM feeds)
    GROUP BY ALL)"""

# csv_headers has one row per file; csv_rows has one row per record, joined to its file's header.
CSV_ROWS_CTE = """csv_split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_records),
csv_headers AS (SELECT location, file_name, fields AS header FROM csv_split WHERE record_no = 0),
csv_rows AS (FROM csv_split JOIN csv_headers USING (location, file_name) WHERE record_no > 0)"""


def csv_field(column: str) -> str:
    """Build an expression that reads a field from ``csv_rows``, treating empty strings as null."""
    return f"nullif(fields[list_position(header, '{column}')], '')"


def parse_timestamp(expr: str) -> str:
    """Text such as ``2024-07-01T09:30:00Z`` as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def parse_bigint(expr: str) -> str:
    """Build an expression that parses digits with an optional minus sign as a 64-bit integer."""
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"
    )


def parse_double(expr: str) -> str:
    """Build an expression that parses digits with an optional minus and fraction as a double."""
    pattern = "-?[0-9]+([.][0-9]+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


CSV_USERS_CTE = f"""{CSV_ROWS_CTE},
csv_users AS (
    SELECT location, file_name, {", ".join(f"{csv_field(c)} AS {c}" for c in USER_COLUMNS)}
    FROM csv_rows)"""


def extract_batch_number(path: str, extension: str = "(csv|avro)") -> str:
    """Build an expression that extracts the batch number from a file path."""
    return f"try_cast(regexp_extract({path}, '([0-9]+)[.]{extension}$', 1) AS BIGINT)"


BATCHED_CTE = f"""batched AS (
    SELECT *, {extract_batch_number("file_name", "avro")} AS batch FROM avro_users WHERE batch IS NOT NULL)"""


def json_objects(table: str) -> str:
    """Build a subquery that selects lines holding valid JSON objects, parsed into ``doc``."""
    return f"""(
        SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS doc FROM {table}
        WHERE json_type(doc) = 'OBJECT')"""


def compliance_ratio(condition: str) -> str:
    """Build an aggregate for the fraction of rows matching a condition (null for empty input)."""
    return f"count(*) FILTER ({condition}) / nullif(count(*), 0)"


def non_null_counts(
    table: str, group_by: Sequence[str] = (), columns: str = "*"
) -> str:
    """Build a subquery of ``row_count`` and non-null count (``filled``) per group and column."""
    group_keys = "".join(f"{key}, " for key in group_by)
    return f"""(
        UNPIVOT (
            SELECT {group_keys}count(*) AS row_count, count(COLUMNS({columns})) FROM {table} GROUP BY ALL)
        ON COLUMNS(* EXCLUDE ({group_keys}row_count)) INTO NAME column_name VALUE filled)"""


def user_non_null_counts(table: str, group_by: Sequence[str] = ()) -> str:
    """Build the `non_null_counts` subquery for the user columns."""
    return non_null_counts(table, group_by, str(list(USER_COLUMNS)))


def key_counts(
    table: str, key_columns: Sequence[str], group_by: Sequence[str] = ()
) -> str:
    """Build a subquery of ``keyed_rows``, ``distinct_keys`` and ``single_keys`` per group."""
    group_keys = "".join(f"{key}, " for key in group_by)
    has_key = " OR ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""(
        SELECT {group_keys}coalesce(sum(n), 0)::BIGINT AS keyed_rows,
               count(*) FILTER (n > 0) AS distinct_keys, count(*) FILTER (n = 1) AS single_keys
        FROM (SELECT {group_keys}count(*) FILTER ({has_key}) AS n FROM {table}
              GROUP BY {group_keys}{", ".join(key_columns)})
        GROUP BY ALL)"""


def uniqueness(table: str, column: str) -> str:
    """Build a scalar subquery for a column's uniqueness (null if it has no non-null values)."""
    return f"(SELECT single_keys / nullif(keyed_rows, 0) FROM {key_counts(table, [column])})"


def default_suite_metrics(
    table: str, amount_column: str, group_by: Sequence[str] = (), columns: str = "*"
) -> str:
    """Build a subquery of ``check_name``, ``instance`` and ``value`` for the default suite."""
    group_keys = "".join(f"{key}, " for key in group_by)
    return f"""(
        SELECT {group_keys}'Size nonzero' AS check_name, '*' AS instance, count(*)::DOUBLE AS value
        FROM {table} GROUP BY ALL
        UNION ALL
        SELECT {group_keys}'Salary positive', '{amount_column} is non-negative',
               {compliance_ratio(f"coalesce({amount_column}, 0) >= 0")}
        FROM {table} GROUP BY ALL
        UNION ALL
        SELECT {group_keys}'Fields complete', column_name, filled / nullif(row_count, 0)
        FROM {non_null_counts(table, group_by, columns)})"""


def with_check_results(metrics_sql: str, group_by: Sequence[str] = ()) -> str:
    """A subquery that adds ``constraint_success`` and ``check_success`` to measured values."""
    group_keys = "".join(f"{key}, " for key in group_by)
    return f"""(
        SELECT *, bool_and(constraint_success) OVER (PARTITION BY {group_keys}check_name) AS check_success
        FROM (SELECT * REPLACE (coalesce(value, 0) AS value),
                     coalesce(if(instance = '*', value > 0, value = 1), false) AS constraint_success
              FROM {metrics_sql}))"""
