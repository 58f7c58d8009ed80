"""Reading, writing and listing files."""

import csv

import pytest
from pyspark.sql import functions as F

from feedwarden import read_files, write_files
from feedwarden.functions.paths import extract_batch_number
from feedwarden.plans.quality import ResultArchive, assess_movies
from feedwarden.plans.records import generate_records, query_and_store
from feedwarden.sources.formats import read_table
from feedwarden.sources.task_files import resolve_path
from tests.helpers import collect_sorted, write_text_file, collect_rows, table


@pytest.mark.parametrize("file_format", ["avro", "json", "orc", "parquet"])
def test_edge_case_values_round_trip_through_write_and_append(
    spark, odd_tables, tmp_path, file_format
):
    users_df = read_table(spark, odd_tables, "stored_users")
    output_dir = str(tmp_path / "a [b]")
    write_files(users_df.repartition(3), file_format, output_dir)
    write_files(users_df, file_format, output_dir, append=True)
    schema = users_df.schema if file_format == "json" else None
    stored_df = read_files(spark, file_format, output_dir, schema)
    assert repr(collect_sorted(stored_df)) == repr(
        collect_sorted(users_df.union(users_df))
    )


def test_csv_preserves_quotes_newlines_and_spaces_and_infers_types(spark, tmp_path):
    df = table(
        spark, "n int, x double, t string", (1, 0.5, ' "a",\n\nb\\'), (2, None, " c ")
    )
    write_files(df, "csv", str(tmp_path / "out"))
    stored_df = read_files(spark, "csv", str(tmp_path / "out"))
    assert (stored_df.dtypes, collect_sorted(stored_df)) == (
        df.dtypes,
        collect_sorted(df),
    )


def test_csv_reader_rejects_mismatched_column_order(spark, tmp_path):
    write_text_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_text_file(tmp_path / "2.csv", "b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, "csv", str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("base", "path", "address"),
    [
        ("file:/in", "a b/./c/", "file:/in/a b/c"),
        ("hdfs://host:8020/in", "/other//a", "hdfs://host:8020/other/a"),
        ("hdfs://host/in", "file:///x/../y", "file:/y"),
        ("s3a://bucket/", "12:30/u1.csv", "s3a://bucket/12:30/u1.csv"),
    ],
)
def test_path_resolution_matches_hadoop(base, path, address):
    assert resolve_path(base, path) == address


def test_batch_number_uses_full_numeric_suffix(spark):
    expected_by_path = {"u11.csv": 11, "u003.avro": 3, "7.csv": 7, "u1_2.csv": 2}
    invalid_paths = [
        "9/.csv",
        "u4.csv.tmp",
        "u4.CSV",
        "u4.csv\n",
        "u\u0664.csv",
        "9" * 20 + ".csv",
    ]
    expected_by_path |= dict.fromkeys(invalid_paths)
    paths_df = table(spark, "path string", *expected_by_path)
    assert (
        dict(collect_rows(paths_df.select("path", extract_batch_number(F.col("path")))))
        == expected_by_path
    )


def test_records_job_overwrites_previous_output(spark, tmp_path):
    query_and_store(generate_records(spark, 300), str(tmp_path))
    result_df = query_and_store(generate_records(spark, 100), str(tmp_path))
    expected = [
        (step, key, f"val_{key}") for step in ("all", "stored") for key in range(1, 101)
    ]
    expected += [
        ("formatted", None, f"Key: {key}, Value: val_{key}") for key in range(1, 10)
    ]
    expected += [("count", 100, None), ("filtered", 1, None), ("alias", None, "val_1")]
    assert collect_sorted(result_df) == sorted(expected, key=repr)
    assert spark.read.parquet(str(tmp_path)).count() == 100


def test_movie_job_reports_schema_and_archives_failures(spark, tmp_path):
    write_text_file(
        tmp_path / "in/movies.json", '{"title":"Twin","major_genre":"Drama"}\n' * 2
    )
    assessment = assess_movies(spark, str(tmp_path / "in"))
    assert collect_rows(assessment.schema, "path") == ["major_genre", "title"]
    assert assessment.overview().count() == 22

    archive = ResultArchive(spark, str(tmp_path / "archive"))
    archive.append(assessment.verification)
    assert collect_rows(
        archive.read("checkresults"), "constraint_status", "constraint_message"
    ) == [
        ("Success", None),
        ("Success", None),
        ("Failure", "Value: 0.0 does not meet the constraint requirement!"),
        ("Failure", "No row has a value for the key."),
    ]


def test_movie_job_resolves_columns_case_insensitively(spark, tmp_path):
    write_text_file(
        tmp_path / "m.json", '{"Title":"Oak","Major_Genre":"Drama","US_DVD_Sales":5}\n'
    )
    assessment = assess_movies(spark, str(tmp_path))
    assert collect_rows(assessment.counts, "value") == [1]
    assert collect_rows(assessment.verification.status()) == ["Success"]
    assert assessment.overview().count() == 22
