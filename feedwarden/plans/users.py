"""User table jobs: union source formats, merge deliveries and export sorted records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.analyzers import NonNegative
from feedwarden.operators.conversion import cast_columns
from feedwarden.operators.joins import lookup_join, union_labeled
from feedwarden.operators.ordering import first_per_key, with_row_numbers
from feedwarden.schemas import RECORD_KEY, STORED_USER_SCHEMA, USER_COLUMNS
from feedwarden.sources.formats import write_and_reread
from feedwarden.sources.tables import StoredTable
from feedwarden.workspace import materialize

# Spark pads part file numbers to five digits, so file names only sort correctly up to this limit.
_MOST_ORDERED_FILES = 100_000


def union_formats(users_by_format: Mapping[str, DataFrame]) -> DataFrame:
    """Cast each format's users to the stored schema and union them, labeled by ``datatype``."""
    converted = {
        name: cast_columns(df, STORED_USER_SCHEMA).select(*USER_COLUMNS)
        for name, df in users_by_format.items()
    }
    return union_labeled(converted, "datatype")


def merge_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge in the latest delivered record per id, replacing all stored rows with that id.

    Deliveries with a null id are ignored. Ties on ``registration_dttm`` are broken by taking the
    last record by location, file name and record number.
    """
    incoming_df = cast_columns(deliveries.filter("id IS NOT NULL"), STORED_USER_SCHEMA)
    latest_first = [
        F.desc_nulls_last(name) for name in ("registration_dttm", *RECORD_KEY)
    ]
    latest_df = first_per_key(incoming_df, ["id"], latest_first)
    unchanged_df = lookup_join(
        stored, _get_distinct_ids(deliveries), ["id"], "left_anti"
    )
    return latest_df.select(*USER_COLUMNS).union(unchanged_df.select(*USER_COLUMNS))


def upsert_deliveries(table_folder: str, deliveries: DataFrame) -> DataFrame:
    """Overwrite the Parquet table in `table_folder` with the result of `merge_deliveries`.

    Returns the merged table with an extra ``action`` column, which is not stored:
    ``updated``, ``inserted`` or ``kept``.
    """
    table = StoredTable(deliveries.sparkSession, table_folder)
    stored_df = table.read()
    stored_ids = stored_df.selectExpr("id", "'updated' AS action").distinct()
    actions = materialize(
        _get_distinct_ids(deliveries).join(stored_ids, "id", "left").fillna("inserted")
    )
    table.replace(merge_deliveries(stored_df, deliveries))
    merged_df = lookup_join(table.read(), actions, ["id"], "left")
    return merged_df.selectExpr(*USER_COLUMNS, "coalesce(action, 'kept') AS action")


def purge_and_append(table_folder: str, deliveries: DataFrame) -> None:
    """Rewrite a Parquet user table without its invalid rows, then append the valid deliveries.

    A row is valid unless its salary is negative. Rows and ids are not deduplicated.
    """
    table = StoredTable(deliveries.sparkSession, table_folder)
    stored_df = table.read()
    is_valid = NonNegative("salary").condition(stored_df)
    table.replace(stored_df.filter(is_valid))
    table.append(
        cast_columns(deliveries, STORED_USER_SCHEMA)
        .filter(is_valid)
        .select(*USER_COLUMNS)
    )


def export_sorted(
    records: DataFrame, order: Sequence[str], columns: Sequence[str], folder: str
) -> DataFrame:
    """Write `columns` and ``position`` as Parquet, globally sorted by `order` in file name order."""
    projected_df = records.select(*dict.fromkeys((*columns, *order)))
    sort_only_columns = [name for name in order if name not in columns]
    numbered_df = with_row_numbers(projected_df, order, "position", sort_only_columns)
    if numbered_df.rdd.getNumPartitions() > _MOST_ORDERED_FILES:
        repartitioned_df = numbered_df.repartitionByRange(
            _MOST_ORDERED_FILES, "position"
        )
        numbered_df = repartitioned_df.sortWithinPartitions("position")
    return write_and_reread(numbered_df, folder)


def _get_distinct_ids(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("id").dropna().distinct()
