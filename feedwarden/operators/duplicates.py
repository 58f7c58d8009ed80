"""Detect duplicate rows and keys. All comparisons are null-safe, and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import column, quoted
from feedwarden.operators.joins import lookup_join
from feedwarden.schemas import FILE_KEY


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    Nested values are compared recursively, ignoring map entry order. Uses ``groupBy`` because
    ``distinct`` doesn't support map columns.
    """
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def find_duplicate_keys(
    records: DataFrame, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each duplicate key with its occurrence, file, location and version counts.

    A version is a distinct combination of `value_cols`. Duplicate keys are identified first from
    the key column alone, and only their records are shuffled. They are partitioned by key and
    version, or by key and file, so even a hot key is distributed across tasks.
    """
    counts = (
        records.filter(column(key_col).isNotNull()).groupBy(quoted(key_col)).count()
    )
    duplicates = lookup_join(
        records, counts.filter("count > 1").drop("count"), [key_col], "left_semi"
    )
    version_counts = (
        count_row_occurrences(
            duplicates.select(*map(quoted, dict.fromkeys((key_col, *value_cols))))
        )
        .groupBy(quoted(key_col))
        .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("versions"))
    )
    source_counts = (
        duplicates.select(quoted(key_col), *FILE_KEY)
        .distinct()
        .groupBy(quoted(key_col))
        .agg(
            F.count("*").alias("files"), F.count_distinct("location").alias("locations")
        )
    )
    return version_counts.join(source_counts, key_col).select(
        quoted(key_col), "occurrences", "files", "locations", "versions"
    )
