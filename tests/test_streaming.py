"""Streaming query restarts, micro-batch replay and checkpoint recovery."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden import write_files
from feedwarden.plans.ledger import compact_ledger, open_ledger
from feedwarden.schemas import LEDGER_SCHEMA
from feedwarden.sources.formats import read_table
from feedwarden.sources.tables import KeyedTable
from feedwarden.streaming import monitors
from feedwarden.streaming.flattening import start_flattening
from feedwarden.streaming.runtime import StreamConfig, read_file_stream
from tests.comparison import assert_same_rows
from tests.helpers import collect_sorted, write_avro_file, table

RESULT_COLUMNS = (
    "location",
    "file_name",
    "metrics.value",
    "validation.constraint_success",
)


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"), state_partitions=2)


def crash_after_sink_write(
    monkeypatch, sink_class: type, method_name: str, start_query
) -> None:
    """Run a streaming query that crashes after the sink write, before Spark commits the batch."""
    original_write = getattr(sink_class, method_name)

    def write_then_crash(*args):
        original_write(*args)
        raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(sink_class, method_name, write_then_crash)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("monitor", "source"),
    [
        (monitors.SENDER_PROFILES, "avro_users"),
        (monitors.DAILY_REVIEWS, "reviews"),
        (monitors.DUPLICATE_REVIEWS, "reviews"),
        (monitors.LATEST_STATUS, "run_ledger"),
    ],
)
def test_monitor_matches_batch_result_after_crash_recovery(
    spark, odd_tables, tmp_path, monkeypatch, progress, monitor, source
):
    source_df = read_table(spark, odd_tables, source)
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "table")
    in_first_batch = F.monotonically_increasing_id() < 30

    def start_query():
        return monitor.start(
            read_file_stream(spark, "parquet", input_dir, source_df.schema),
            output_dir,
            progress,
        )

    original_conf = spark.conf.getAll
    write_files(source_df.filter(in_first_batch), "parquet", input_dir)
    crash_after_sink_write(monkeypatch, KeyedTable, "upsert", start_query)
    write_files(source_df.filter(~in_first_batch), "parquet", input_dir, append=True)
    start_query().awaitTermination()

    assert_same_rows(
        monitor.read(spark, output_dir).toArrow(),
        monitor.aggregate(source_df).toArrow(),
    )
    assert spark.conf.getAll == original_conf


def test_latest_status_monitor_handles_compacted_ledger(
    spark, odd_tables, tmp_path, progress
):
    history_df = read_table(spark, odd_tables, "run_ledger")
    ledger = open_ledger(spark, str(tmp_path / "ledger"))
    status_dir = str(tmp_path / "board")
    ledger.append(history_df.filter("new_checkpoint < 3"))
    compact_ledger(spark, ledger.folder)
    ledger.append(history_df.filter("new_checkpoint >= 3"))

    stream_df = read_file_stream(spark, "parquet", ledger.folder, LEDGER_SCHEMA)
    monitors.LATEST_STATUS.start(stream_df, status_dir, progress).awaitTermination()
    expected_df = monitors.LATEST_STATUS.aggregate(history_df)
    assert collect_sorted(
        monitors.LATEST_STATUS.read(spark, status_dir)
    ) == collect_sorted(expected_df)


def test_flattened_schema_is_stable_when_new_map_keys_arrive(spark, tmp_path):
    schema_ddl = "s struct<m: map<string, int>>"
    stream_config = StreamConfig(
        str(tmp_path / "progress"), interval="100 milliseconds"
    )
    for file_name, entries in [("1.avro", {"a": 1}), ("2.avro", {"a": 2, "new": 3})]:
        write_avro_file(
            tmp_path / "in" / file_name, table(spark, schema_ddl, {"m": entries})
        )
        query = start_flattening(
            spark,
            str(tmp_path / "in"),
            StructType.fromDDL(schema_ddl),
            {"s__m": ["a"]},
            str(tmp_path / "out"),
            stream_config,
        )
        query.processAllAvailable()
        query.stop()
    wide_df = spark.read.parquet(str(tmp_path / "out"))
    assert (wide_df.columns, collect_sorted(wide_df, "s__m__a")) == (
        ["s__m", "s__m__a"],
        [1, 2],
    )
