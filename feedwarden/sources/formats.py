"""A common reader and writer for JSON Lines, CSV, Avro, Parquet, ORC and plain text."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.sources.storage import escape_glob

Paths = str | Sequence[str]

# Spark ships the Avro format, but only an optional package registers its short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        # The default is NUL, which would strip NUL characters from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "inferSchema": True,
        "enforceSchema": False,
    },
}
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def get_provider(file_format: str) -> str:
    """Return the Spark data source name for the format."""
    return _PROVIDERS.get(file_format, file_format)


def file_uri() -> Column:
    """Return the percent-encoded path of each row's source file."""
    return F.col("_metadata.file_path")


def read_files(
    spark: SparkSession,
    file_format: str,
    paths: Paths,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read files or folders into one DataFrame, without glob expansion.

    Without `schema`, JSON and CSV types are inferred from all the data and the other formats
    use their embedded schema. CSV files with mismatched headers are rejected rather than
    combined by position; use `csv_files.read_by_header` for those.
    """
    reader = spark.read.format(get_provider(file_format))
    reader = reader.options(**_READ_OPTIONS.get(file_format, {}) | options)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else paths
    return reader.load([escape_glob(path) for path in paths])


def write_files(
    df: DataFrame,
    file_format: str,
    folder: str,
    *,
    append: bool = False,
    **options: Any,
) -> None:
    """Write a DataFrame to a new folder or, with `append`, add it to a dataset that may exist.

    To overwrite a table, use `tables.StoredTable`, which keeps the old data until the new data
    is committed.
    """
    writer = df.write.format(get_provider(file_format)).mode(
        "append" if append else "errorifexists"
    )
    writer.options(**_WRITE_OPTIONS.get(file_format, {}) | options).save(folder)


def write_and_reread(df: DataFrame, folder: str) -> DataFrame:
    """Materialize a DataFrame as a new Parquet dataset and read it back."""
    write_files(df, "parquet", folder)
    return read_files(df.sparkSession, "parquet", folder, df.schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from `folder`."""
    return read_files(spark, "parquet", f"{folder}/{name}.parquet")
