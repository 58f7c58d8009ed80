"""Jobs for nesting delivered user records and flattening nested datasets."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.functions.text import build_name_struct
from feedwarden.operators.duplicates import count_row_occurrences
from feedwarden.operators.nested import (
    MAX_MAP_KEYS,
    describe_schema,
    find_map_keys,
    flatten,
    widen_map,
)
from feedwarden.sources.avro_files import read_avro
from feedwarden.sources.formats import Paths, read_files, write_files
from feedwarden.sources.storage import Storage
from feedwarden.workspace import create_local_dataframe, materialize

_log = logging.getLogger(__name__)

LETTER_MAP_COLUMN = "name__last_letters"


class WideTable(NamedTuple):
    """A flattened table with descriptions of its schema before and after flattening."""

    table: DataFrame
    schema_before: DataFrame
    schema_after: DataFrame


def append_nested(
    users: DataFrame, output_folder: str, observation: Observation | None = None
) -> None:
    """Add a nested ``name`` struct to each user and append the result to an Avro dataset.

    If given, `observation` captures the largest letter map written, under `LETTER_MAP_COLUMN`.
    """
    nested_df = users.withColumn(
        "name", build_name_struct(F.col("first_name"), F.col("last_name"))
    )
    if observation is not None:
        letter_map = F.col("name.last_letters")
        nested_df = nested_df.observe(
            observation,
            F.max_by(letter_map, F.size(letter_map)).alias(LETTER_MAP_COLUMN),
        )
    write_files(nested_df, "avro", output_folder, append=True)


def nest_files(spark: SparkSession, input_paths: Paths, output_folder: str) -> None:
    """Run `append_nested` on Avro files or folders, read recursively. Reruns append duplicates."""
    append_nested(
        read_avro(spark, input_paths, recursiveFileLookup=True), output_folder
    )


def read_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read ids and names from a nested dataset as flat columns, with letters sorted by position."""
    return read_files(spark, "avro", folder).selectExpr(
        "id",
        "name.full AS name_full",
        "name.first AS name_first",
        "name.last AS name_last",
        "sort_array(map_keys(name.last_letters)::array<int>)::array<string> AS letter_keys",
        """sort_array(arrays_zip(
            map_keys(name.last_letters)::array<int>, map_values(name.last_letters)
        ))['1'] AS letters""",
        "name.components",
        "name.name.full AS inner_full",
        "name.name.first AS inner_first",
        "name.name.last AS inner_last",
    )


def flatten_files(
    spark: SparkSession,
    folder: str,
    map_column: str,
    max_keys: int = MAX_MAP_KEYS,
    *,
    keys: Iterable[str] | None = None,
) -> WideTable:
    """Flatten an Avro dataset and expand `map_column` (a flattened name) into one column per key.

    Discovering the keys requires an extra scan of the dataset unless `keys` is provided.
    """
    nested_df = read_avro(spark, folder)
    wide_df = widen_map(flatten(nested_df), map_column, keys, most_keys=max_keys)
    _log.info(
        "Flattened\n%s\nto\n%s",
        nested_df.schema.treeString(),
        wide_df.schema.treeString(),
    )
    return WideTable(wide_df, describe_schema(nested_df), describe_schema(wide_df))


def nest_and_flatten(users: DataFrame, output_folder: str) -> WideTable:
    """Write the users to a new nested dataset and flatten it, reading it back only once.

    Letter maps are keyed by position, so the largest map contains the keys of all the others.
    """
    spark = users.sparkSession
    observation = Observation()
    append_nested(users, Storage(spark).claim(output_folder), observation)
    schema = StructType.fromDDL(f"{LETTER_MAP_COLUMN} map<string, string>")
    keys = find_map_keys(
        create_local_dataframe(spark, [observation.get], schema), LETTER_MAP_COLUMN
    )
    return flatten_files(spark, output_folder, LETTER_MAP_COLUMN, keys=keys)


def write_deduplicated(
    df: DataFrame, output_folder: str, file_format: str
) -> DataFrame:
    """Write distinct rows, dropping duplicates from reruns. Return them with a ``copies`` count."""
    deduplicated_df = materialize(count_row_occurrences(df))
    write_files(deduplicated_df.drop("copies"), file_format, output_folder)
    return deduplicated_df
