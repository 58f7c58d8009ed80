"""Flatten nested Avro files as they arrive."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedwarden.operators.nested import flatten, widen_map
from feedwarden.streaming.runtime import StreamConfig, read_file_stream, start


def start_flattening(
    spark: SparkSession,
    input_folder: str,
    schema: StructType,
    map_keys: Mapping[str, Iterable[str]],
    output_folder: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Flatten incoming files and append their rows to a Parquet dataset exactly once.

    `map_keys` lists the keys to expand into columns for each map, by flattened column name.
    This keeps the output schema fixed regardless of the incoming data.
    """
    flattened_df = flatten(
        read_file_stream(spark, "avro", input_folder, schema, name_pattern="*.avro")
    )
    for map_column, keys in map_keys.items():
        flattened_df = widen_map(flattened_df, map_column, keys)
    return start(
        spark,
        flattened_df.writeStream.format("parquet").option("path", output_folder),
        config,
    )
