"""Building nested columns, flattening structs, expanding maps and describing schemas."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from feedwarden import describe_schema, flatten, read_files, widen_map
from feedwarden.functions.text import build_char_map, build_name_struct
from feedwarden.operators.nested import MAX_MAP_KEYS, find_map_keys
from feedwarden.plans.nesting import (
    LETTER_MAP_COLUMN,
    flatten_files,
    nest_and_flatten,
    nest_files,
    write_deduplicated,
)
from feedwarden.queries.nested import nest_flatten_profile
from feedwarden.queries.profiles import schema_listing
from feedwarden.schemas import NESTED_USER_SCHEMA, RECORD_KEY
from feedwarden.sources.formats import read_table
from feedwarden.workspace import collect_bounded
from tests.helpers import (
    collect_sorted,
    write_avro_file,
    physical_plan,
    collect_rows,
    table,
)


def test_char_map_splits_by_code_point(spark):
    df = table(spark, "t string", "a🌿\n", "e\u0301", "", None)
    expected = [{"0": "a", "1": "🌿", "2": "\n"}, {"0": "e", "1": "\u0301"}, {}, None]
    assert collect_rows(df.select(build_char_map(F.col("t")))) == expected


def test_full_name_skips_null_parts_but_keeps_empty_strings(spark):
    records = [("Mia", "Oak"), (None, "Oak"), ("", "Oak"), (None, None)]
    df = table(spark, "a string, b string", *records)
    names_df = df.select(build_name_struct(F.col("a"), F.col("b")).alias("n"))
    assert (
        collect_rows(names_df, "n.full")
        == collect_rows(names_df, "n.name.full")
        == ["Mia Oak", "Oak", " Oak", ""]
    )
    assert collect_rows(names_df, "n.components")[1] == ["Oak", None, "Oak"]


def test_flatten_expands_structs_and_preserves_arrays(spark):
    df = table(
        spark,
        "`a.b` struct<c: struct<`d.e`: int>, f: array<struct<g: int>>>, h int",
        ({"c": {"d.e": 1}, "f": [{"g": 2}]}, 3),
        (None, 4),
    )
    flat_df = flatten(df)
    assert flat_df.columns == ["a.b__c__d.e", "a.b__f", "h"]
    assert collect_rows(flat_df) == [(1, [(2,)], 3), (None, None, 4)]


@pytest.mark.parametrize("other", ["a__b", "A__B"])
def test_rejects_column_name_collisions(spark, other):
    with pytest.raises(ValueError, match="a__b"):
        flatten(table(spark, f"a struct<b: int>, {other} int"))
    with pytest.raises(ValueError, match="a__b"):
        widen_map(table(spark, f"a map<string, int>, {other} int"), "a", ["b"])


def test_flatten_allows_nested_schema_pruning(spark, sample_tables):
    flat_df = flatten(read_table(spark, sample_tables, "nested_users"))
    assert "struct<name:struct<last:string>>" in physical_plan(
        flat_df.select("name__last")
    )


def test_discovered_map_keys_become_columns_in_lexicographic_order(spark):
    wide_df = widen_map(
        table(spark, "m map<int, string>", {2: "x", 10: None}, {}, None), "m"
    )
    assert wide_df.columns == ["m", "m__10", "m__2"]
    assert collect_rows(wide_df.drop("m")) == [(None, "x"), (None, None), (None, None)]


def test_exceeding_map_key_limit_raises_instead_of_truncating(spark):
    df = table(spark, "m map<string, int>", {"a": 1, "b": 2}, {"c": 3})
    assert sorted(find_map_keys(df, "m", most=3)) == ["a", "b", "c"]
    with pytest.raises(ValueError, match="more than 2 keys"):
        find_map_keys(df, "m", most=2)


def test_schema_is_listed_depth_first(spark):
    df = table(spark, "m map<string, array<struct<x: bigint>>>, t timestamp")
    assert collect_rows(describe_schema(df)) == [
        ("m", 1, 1, "map", True),
        ("m.key", 2, 2, "string", False),
        ("m.value", 3, 2, "array", True),
        ("m.value.element", 4, 3, "struct", True),
        ("m.value.element.x", 5, 4, "long", True),
        ("t", 6, 1, "timestamp", True),
    ]


def test_schema_listing_covers_every_field_of_three_tables(spark, sample_tables):
    schema_stats_df = (
        schema_listing(spark, sample_tables)
        .groupBy("table_name")
        .max("position", "depth")
    )
    assert collect_sorted(schema_stats_df) == [
        ("movies", 16, 1),
        ("nested_users", 26, 3),
        ("run_ledger", 30, 4),
    ]


def test_nest_twice_then_deduplicate_and_flatten(spark, odd_tables, tmp_path):
    users_df = read_table(spark, odd_tables, "avro_users").drop(*RECORD_KEY).distinct()
    write_avro_file(tmp_path / "in/site/userdata1.avro", users_df)
    nested_dir = str(tmp_path / "nested")
    deduplicated_dir = str(tmp_path / "distinct")
    nest_files(spark, str(tmp_path / "in"), nested_dir)
    nest_files(spark, [str(tmp_path / "in/site/userdata1.avro")], nested_dir)

    stored_df = read_files(spark, "avro", nested_dir)
    assert stored_df.schema == NESTED_USER_SCHEMA
    assert (
        collect_rows(write_deduplicated(stored_df, deduplicated_dir, "avro"), "copies")
        == [2] * users_df.count()
    )
    assert read_files(spark, "avro", deduplicated_dir).schema == NESTED_USER_SCHEMA

    result = flatten_files(spark, deduplicated_dir, LETTER_MAP_COLUMN)
    letter_columns = sorted(
        result.table.columns[21:], key=lambda name: int(name.rpartition("_")[2])
    )
    last_name_expr = f"if({LETTER_MAP_COLUMN} IS NULL, NULL, concat_ws('', {', '.join(letter_columns)}))"
    assert collect_sorted(result.table, last_name_expr) == collect_sorted(
        users_df, "last_name"
    )
    assert "name.name.full" in collect_rows(result.schema_before, "path")
    assert "name__name__full" in collect_rows(result.schema_after, "path")


def test_nest_flatten_profile_discovers_map_keys_without_file_scan(spark, odd_tables):
    with patch(
        "feedwarden.operators.nested.collect_bounded", wraps=collect_bounded
    ) as collect_spy:
        nest_flatten_profile(spark, odd_tables)
    collect_spy.assert_called_once()
    assert collect_spy.call_args.args[0].inputFiles() == []


@pytest.mark.parametrize(
    "last_names",
    [[], [None], ["", None], ["Oak", "Oak", None, "🌿" * 5, " e\u0301\n" * 3]],
)
def test_nest_and_flatten_matches_flatten_files(spark, tmp_path, last_names):
    records = ((1, None, name) for name in last_names)
    users_df = table(spark, "id int, first_name string, last_name string", *records)
    nested_dir = str(tmp_path / "nested")
    actual_df = nest_and_flatten(users_df, nested_dir).table
    expected_df = flatten_files(spark, nested_dir, LETTER_MAP_COLUMN).table
    assert (actual_df.schema, collect_sorted(actual_df)) == (
        expected_df.schema,
        collect_sorted(expected_df),
    )


def test_nest_and_flatten_rejects_too_many_keys_and_existing_output(spark, tmp_path):
    users_df = table(
        spark, "first_name string, last_name string", ("a", "b" * (MAX_MAP_KEYS + 1))
    )
    with pytest.raises(ValueError, match=f"more than {MAX_MAP_KEYS} keys"):
        nest_and_flatten(users_df, str(tmp_path / "nested"))
    with pytest.raises(FileExistsError):
        nest_and_flatten(users_df, str(tmp_path / "nested"))
