"""Parse and validate raw CSV records against the header of their source file.

The input has ``location``, ``file_name``, ``record_no`` (0 for the header) and ``record_text``.
Where possible, records are aggregated by field position first and joined to their header
afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from feedwarden.functions.columns import collection_literal, evaluate_once, quoted
from feedwarden.functions.csv_text import (
    count_fields,
    find_header_positions,
    split_fields,
)
from feedwarden.functions.parsing import (
    SCIENTIFIC_NOTATION_PATTERN,
    INTEGER_PATTERN,
    parse_as,
)
from feedwarden.operators.batches import with_batch
from feedwarden.operators.joins import lookup_join
from feedwarden.operators.ordering import with_previous_row
from feedwarden.schemas import BATCH_KEY, FILE_KEY, RECORD_KEY
from feedwarden.workspace import materialize

# Numeric types are ordered from narrowest to widest.
_CANDIDATE_TYPES = ("int", "bigint", "double", "timestamp", "string")


def _parse_headers(records: DataFrame) -> DataFrame:
    names = split_fields(F.col("record_text"))
    return records.filter("record_no = 0").select(*FILE_KEY, names.alias("header"))


def _parse_data_rows(records: DataFrame) -> DataFrame:
    return records.filter("record_no != 0").withColumn(
        "_fields", split_fields(F.col("record_text"))
    )


def _with_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return data rows with their header's ``_width`` and ``_value_<n>`` for ``columns[n]``."""
    positions = find_header_positions(
        F.col("header"), collection_literal(list(columns), "array<string>")
    )
    layouts = _parse_headers(records).select(
        *FILE_KEY, F.size("header").alias("_width"), positions.alias("_places")
    )
    value_exprs = (
        f"get(_fields, _places[{i}]) AS _value_{i}" for i in range(len(columns))
    )
    return lookup_join(_parse_data_rows(records), layouts, FILE_KEY).selectExpr(
        "*", *value_exprs
    )


def select_by_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the record key and `columns` as strings. Empty or missing values become null."""
    value_exprs = (
        f"nullif(_value_{i}, '') AS {quoted(name)}" for i, name in enumerate(columns)
    )
    return _with_values(records, columns).selectExpr(*RECORD_KEY, *value_exprs)


def find_bad_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return raw records that don't match their header or `schema`, with a failure ``reason``.

    The reason is ``field_count``, or else the name of the first column that fails to parse.
    """
    typed_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    reason = F.when(F.size("_fields") != F.col("_width"), "field_count")
    for i, field in enumerate(typed_fields):
        text = F.col(f"_value_{i}")
        reason = reason.when(
            (text != "") & parse_as(text, field.dataType).isNull(), field.name
        )
    validated = _with_values(records, [field.name for field in typed_fields]).select(
        *RECORD_KEY, evaluate_once(reason).alias("reason"), "record_text"
    )
    return validated.filter("reason IS NOT NULL")


def detect_header_drift(
    records: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Compare each file's header with `expected_columns` and count its ragged rows."""
    width = count_fields(F.col("record_text")).alias("width")
    width_counts = _parse_data_rows(records).groupBy(*FILE_KEY, width).count()
    file_stats = (
        _parse_headers(records)
        .join(width_counts, list(FILE_KEY), "left")
        .groupBy(*FILE_KEY, "header")
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr("sum(if(width != size(header), count, 0)) AS ragged"),
        )
    )
    expected = collection_literal(list(expected_columns), "array<string>")
    is_reordered = F.array_intersect("header", expected) != F.array_intersect(
        expected, "header"
    )
    return file_stats.select(
        *FILE_KEY,
        F.array_except(expected, "header").alias("missing"),
        F.array_except("header", expected).alias("unexpected"),
        is_reordered.alias("reordered"),
        "row_count",
        "ragged",
    )


def infer_batch_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest common type per batch and column, alongside the previous type."""
    # Most records in a file share the same type array, so deduplicating leaves few to explode.
    field_types = (
        _parse_data_rows(records)
        .select(*FILE_KEY, F.transform("_fields", _narrowest_type).alias("types"))
        .distinct()
        .select(*FILE_KEY, F.posexplode("types").alias("place", "type_no"))
    )
    header_columns = with_batch(_parse_headers(records), "csv").select(
        *FILE_KEY, "batch", F.posexplode("header").alias("place", "column_name")
    )
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    is_compatible = (widest <= _CANDIDATE_TYPES.index("double")) | (narrowest == widest)
    data_type = F.when(
        is_compatible, collection_literal(_CANDIDATE_TYPES, "array<string>")[widest]
    ).otherwise("string")
    batch_types = (
        header_columns.join(field_types, [*FILE_KEY, "place"], "left")
        .groupBy(*BATCH_KEY, "column_name")
        .agg(data_type.alias("data_type"))
    )
    drift = with_previous_row(
        materialize(batch_types), ["location", "column_name"], "batch", ["data_type"]
    )
    return drift.select(
        *batch_types.columns, F.col("previous.data_type").alias("previous_type")
    )


def _narrowest_type(text: Column) -> Column:
    """Return the `_CANDIDATE_TYPES` index of the first type matching `text`, or null if empty."""
    integer_type_index = (
        F.when(
            text.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _CANDIDATE_TYPES.index("int"),
        )
        .when(text.try_cast("bigint").isNotNull(), _CANDIDATE_TYPES.index("bigint"))
        .otherwise(_CANDIDATE_TYPES.index("double"))
    )
    return (
        F.when(text == "", None)
        # Skip regex matching for values that don't start with a minus sign or a digit.
        .when(~text.between("-", ":"), _CANDIDATE_TYPES.index("string"))
        .when(text.rlike(INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(SCIENTIFIC_NOTATION_PATTERN), _CANDIDATE_TYPES.index("double"))
        .when(
            parse_as(text, TimestampType()).isNotNull(),
            _CANDIDATE_TYPES.index("timestamp"),
        )
        .otherwise(_CANDIDATE_TYPES.index("string"))
    )
