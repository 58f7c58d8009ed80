"""End-to-end CLI tests, from arguments to written files and printed output."""

import pytest

from feedwarden.cli import main
from tests.helpers import write_avro_file, write_text_file, collect_rows, table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args):
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run_command


def test_verify_exit_code_reflects_validation_result(run, tmp_path):
    write_text_file(tmp_path / "t.csv", "salary,debt\n1,-1\n")
    assert run("verify", "csv", tmp_path / "t.csv")[0] == 0
    exit_code, report = run("verify", "csv", tmp_path / "t.csv", "--amount", "debt")
    assert exit_code == 1
    assert "Value: 0.0 does not meet" in report


def test_profile_sql_movies_and_records_commands(run, tmp_path):
    write_text_file(tmp_path / "in/m.json", '{"title":"Oak"}\n')
    assert "Completeness" in run("profile", "json", tmp_path / "in")[1]
    query = "SELECT upper(title) FROM input"
    assert "OAK" in run("sql", "json", tmp_path / "in", "--query", query)[1]
    assert (
        "Sanity" in run("movies", tmp_path / "in", "--archive", tmp_path / "archive")[1]
    )
    assert (tmp_path / "archive/checkresults").is_dir()
    assert (
        "Key: 3, Value: val_3" in run("records", tmp_path / "records", "--count", 3)[1]
    )


def test_validate_then_report_and_compact(run, tmp_path):
    write_text_file(tmp_path / "a/u1.csv", "salary\n-1\n")
    feeds_path = tmp_path / "feeds.csv"
    ledger_path = tmp_path / "ledger"
    write_text_file(
        feeds_path, f"location,datatype,validation_type\n{tmp_path}/a,csv,default\n"
    )
    assert "1 validated" in run("validate", ledger_path, feeds_path)[1]
    assert "Salary positive" in run("ledger", "incidents", ledger_path)[1]
    assert run("compact", ledger_path)[0] == 0
    assert "0 validated" in run("validate", ledger_path, feeds_path)[1]


def test_nest_then_flatten(spark, run, tmp_path):
    users_df = table(spark, "first_name string, last_name string", ("A", "Bo"))
    write_avro_file(tmp_path / "u.avro", users_df)
    run("nest", tmp_path / "u.avro", tmp_path / "nested")
    run("flatten", tmp_path / "nested", "--output", tmp_path / "wide")
    flattened_df = spark.read.parquet(str(tmp_path / "wide"))
    assert collect_rows(flattened_df, "name__name__full", "name__last_letters__1") == [
        ("A Bo", "o")
    ]
