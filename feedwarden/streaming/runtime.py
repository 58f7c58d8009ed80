"""Shared file source, checkpoint configuration and startup helpers for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedwarden.plans.file_groups import FILES_PER_SCAN
from feedwarden.sources.formats import get_provider
from feedwarden.sources.storage import escape_glob
from feedwarden.sources.tables import KeyedTable
from feedwarden.workspace import session_settings

# By default Spark skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings. Restarting with the same checkpoint `folder` resumes the query.

    Without a trigger `interval`, such as ``"5 minutes"``, the query processes all available data
    and stops. `state_partitions` is fixed at the first start and defaults to the session's
    shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession,
    file_format: str,
    folder: str,
    schema: StructType | str,
    *,
    name_pattern: str = "*",
    files_per_batch: int = FILES_PER_SCAN,
) -> DataFrame:
    """Stream files from a folder and its subfolders, regardless of file age."""
    reader = spark.readStream.format(get_provider(file_format)).schema(schema)
    return reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    ).load(escape_glob(folder))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    config: StreamConfig,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a stream. `large_state` keeps its state in RocksDB instead of on the heap."""
    settings = dict(_ROCKSDB_STATE_CONF) if large_state else {}
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    # A query copies the session's settings at startup, so they can be restored immediately.
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", config.folder)
            .trigger(**trigger)
            .start()
        )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a table.

    The rows are totals, not increments, so replaying a micro-batch is idempotent.
    """
    writer = aggregated_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return start(aggregated_df.sparkSession, writer, config, large_state=large_state)
