"""Inspect delivered files and read them in a single scan, tracking each record's source file."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from feedwarden.functions.paths import decode_uri
from feedwarden.operators.joins import BROADCAST_BYTES
from feedwarden.sources import headers, task_files
from feedwarden.sources.formats import file_uri, read_files
from feedwarden.sources.storage import Storage
from feedwarden.workers import ship_library
from feedwarden.workspace import (
    create_local_dataframe,
    session_settings,
    new_work_folder,
)

FILE_PATH_COLUMN = "_address"

# Spark's readers skip files with these name prefixes, even if their paths are passed explicitly.
_HIDDEN_FILE_PREFIXES = ("_", ".")

_DISCOVERY_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_INSPECTION_SCHEMA = (
    StructType()
    .add("address", "string")
    .add("header", ArrayType(StringType()))
    .add("avro_schema", "string")
    .add("damage", "string")
)


class DeliveredFile(NamedTuple):
    """The `inspect_files` result for one file. ``address`` is the path Spark can read it from."""

    address: str
    header: Sequence[str] | None
    avro_schema: str | None
    damage: str | None


def inspect_files(
    files: DataFrame, format_col: Column, *, check_blocks: bool = True
) -> DataFrame:
    """Replace ``address`` with a ``file`` struct matching `DeliveredFile`, preserving nulls.

    Executors read a CSV file's header, or an Avro file's schema and block framing. Files that
    Spark would skip as hidden are copied to shared storage under a visible name.
    """
    spark = files.sparkSession
    ship_library(spark)
    copy_folder = Storage(spark).qualified(new_work_folder(spark, "visible-copies"))

    def inspect_batch(paths: pa.Array, file_formats: pa.Array) -> pa.Array:
        results = [
            path and _inspect_file(path, file_format, copy_folder, check_blocks)
            for path, file_format in zip(paths.to_pylist(), file_formats.to_pylist())
        ]
        return pa.array(results, to_arrow_type(_INSPECTION_SCHEMA))

    repartitioned_df = files.repartition(
        spark.sparkContext.defaultParallelism, "address"
    )
    inspection_col = F.arrow_udf(inspect_batch, _INSPECTION_SCHEMA)(
        "address", format_col
    )
    return repartitioned_df.withColumn("file", inspection_col).drop("address")


def read_with_file_path(
    spark: SparkSession,
    file_format: str,
    paths: Iterable[str],
    schema: StructType | str,
    **options: Any,
) -> DataFrame:
    """Read the files and add each record's source path as `FILE_PATH_COLUMN`."""
    # Cap listing parallelism: given many paths, Spark launches one task per path by default.
    with session_settings(
        spark, {_DISCOVERY_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    ):
        records = read_files(spark, file_format, list(paths), schema, **options)
    return records.withColumn(FILE_PATH_COLUMN, decode_uri(file_uri()))


def with_file_metadata(
    records: DataFrame,
    metadata_by_path: Mapping[str, Mapping[str, Any]],
    schema: StructType,
) -> DataFrame:
    """Replace `FILE_PATH_COLUMN` with the source file's metadata columns, defined by `schema`.

    The metadata is broadcast if it is small enough, which avoids shuffling the records.
    """
    rows = [
        {FILE_PATH_COLUMN: path, **metadata}
        for path, metadata in metadata_by_path.items()
    ]
    lookup_df = create_local_dataframe(
        records.sparkSession,
        rows,
        StructType([*schema]).add(FILE_PATH_COLUMN, "string"),
    )
    can_broadcast = sum(len(repr(row)) for row in rows) <= BROADCAST_BYTES
    return records.join(
        lookup_df.hint("broadcast" if can_broadcast else "merge"), FILE_PATH_COLUMN
    ).drop(FILE_PATH_COLUMN)


def raise_on_corrupt_files(files: Iterable[DeliveredFile]) -> None:
    """Raise if any file is corrupt or unreadable, for readers that can't report per-file errors."""
    for file in files:
        if file.damage:
            raise ValueError(f"{file.address}: {file.damage}")


def _inspect_file(
    path: str, file_format: str, copy_folder: str, check_blocks: bool
) -> DeliveredFile:
    try:
        with task_files.open_file(path) as file:
            header = headers.read_csv_header(file) if file_format == "csv" else None
            schema = headers.read_avro_schema(file) if file_format == "avro" else None
            if schema and check_blocks:
                headers.check_avro_blocks(file)
    except (ValueError, FileNotFoundError, PermissionError) as error:
        return DeliveredFile(path, None, None, str(error))
    if path.rpartition("/")[2].startswith(_HIDDEN_FILE_PREFIXES):
        path, original_path = f"{copy_folder}/{uuid.uuid4().hex}.{file_format}", path
        task_files.copy_file(original_path, path)
    return DeliveredFile(path, header, schema, None)
