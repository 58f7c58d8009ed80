"""Tests for quarantine, batch publishing and late-arriving file metric corrections across reruns."""

import pytest

from feedwarden import Check, Completeness, Level, default_suite
from feedwarden.plans.gating import BatchPublisher, quarantine_records, get_row_rules
from feedwarden.plans.late_files import CorrectedMetrics
from feedwarden.schemas import LEDGER_SCHEMA, METRIC_SCHEMA
from feedwarden.sources.formats import read_table
from feedwarden.workspace import create_local_dataframe
from tests.helpers import collect_sorted, collect_rows, table


def test_every_record_is_either_accepted_or_quarantined(spark, odd_tables, tmp_path):
    records_df = read_table(spark, odd_tables, "avro_users")
    quarantined_df = quarantine_records(
        records_df, default_suite(), f"{tmp_path}/a", f"{tmp_path}/q"
    )
    accepted_df = spark.read.parquet(str(tmp_path / "a"))
    assert not accepted_df.isEmpty()
    assert not any(None in row or row.salary < 0 for row in accepted_df.collect())
    assert repr(
        collect_sorted(accepted_df.union(quarantined_df.drop("broken")))
    ) == repr(collect_sorted(records_df))


def test_row_rules_include_only_strict_row_level_constraints(spark):
    check = Check("Mixed").has_rows().is_unique("a").is_complete("a")
    check = check.has(Completeness("b"), lambda ratio: ratio > 0.5)
    assert get_row_rules(table(spark, "a int, b int"), [check]) == [Completeness("a")]
    with pytest.raises(ValueError, match="no column a"):
        get_row_rules(table(spark, "b int"), [check])


def test_corrected_batch_is_published_and_published_batch_is_immutable(spark, tmp_path):
    checks = [
        Check("Sign").is_non_negative("x"),
        Check("Filled", Level.WARNING).is_complete("x"),
    ]

    def publish(*rows):
        publisher = BatchPublisher(spark, str(tmp_path))
        publisher.publish(
            table(spark, "location string, batch bigint, x int", *rows), checks
        )
        return collect_sorted(publisher.records(), "x"), collect_sorted(
            publisher.decisions(), "batch", "published"
        )

    initial_rows = [("a", 1, 1), ("a", 1, None), ("a", 2, 2), ("a", 2, -3)]
    assert (
        publish(*initial_rows)
        == publish(*initial_rows)
        == ([1, None], [(1, True), (2, False)])
    )
    assert len(list(tmp_path.glob("release=*"))) == 1
    updated_rows = [("a", 1, -9), ("a", 2, 2), ("a", 2, 3)]
    assert publish(*updated_rows) == ([1, 2, 3, None], [(1, True), (2, True)])


def test_late_file_is_counted_once_until_batch_is_revalidated(spark, tmp_path):
    def merge_metrics(input_files, *rows):
        metrics = [
            ("Dataset", "Size", "*", True, 2.0),
            ("Column", "Completeness", "x", True, 0.5),
        ]
        ledger_row = {
            "location": "a",
            "new_checkpoint": 1,
            "input_files": input_files,
            "metrics": [dict(zip(METRIC_SCHEMA.names, metric)) for metric in metrics],
        }
        records_df = table(spark, "location string, file_name string, x int", *rows)
        corrected_metrics = CorrectedMetrics(spark, str(tmp_path))
        corrected_metrics.merge(
            create_local_dataframe(spark, [ledger_row], LEDGER_SCHEMA),
            records_df,
            ["x"],
            "avro",
        )
        return collect_rows(corrected_metrics.read().orderBy("instance"), "new_value")

    on_time_row = ("a", "u1.avro", 1)
    late_rows = [("a", "v1.avro", 5), ("a", "v1.avro", 6)]
    assert merge_metrics(["a/u1.avro"], on_time_row, *late_rows) == [4, 0.75]
    assert merge_metrics(["a/u1.avro"], on_time_row, *late_rows) == [4, 0.75]
    assert merge_metrics(["a/u1.avro"], ("a", "w1.avro", None)) == [5, 0.6]
    assert merge_metrics(["a/u1.avro", "a/v1.avro", "a/w1.avro"]) == [2, 0.5]
