"""Metrics computed by each analyzer, individually and in combination."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden import (
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    CountDistinct,
    Mean,
    NonNegative,
    Size,
    Uniqueness,
    analyze,
    profile,
    successful,
)
from feedwarden.operators.metrics import profile_columns, compute_correlations, measure
from feedwarden.sources.formats import read_table
from tests.helpers import collect_sorted, physical_plan, collect_rows, table

NAN = float("nan")
METRIC_VALUE_EXPR = "if(success, value, NULL)"


def values(df, *analyzers):
    return collect_rows(analyze(df, analyzers), METRIC_VALUE_EXPR)


def test_uniqueness_denominator_excludes_null_keys(spark):
    df = table(spark, "k string", "a", "a", "b", None)
    assert values(df, Uniqueness("k"), CountDistinct("k")) == [1 / 3, 2]


def test_composite_key_excludes_only_all_null_rows(spark):
    df = table(
        spark, "a string, b string", ("x", None), ("x", None), (None, "x"), (None, None)
    )
    assert collect_rows(analyze(df, [Uniqueness("a", "b")])) == [
        ("Multicolumn", "Uniqueness", "a,b", True, 1 / 3, None, 3, 1)
    ]


def test_empty_string_and_nan_count_as_non_null(spark):
    df = table(spark, "t string, x double", ("", NAN), (None, None))
    assert collect_rows(profile(df), "instance", "value") == [
        ("*", 2),
        ("t", 0.5),
        ("x", 0.5),
    ]


def test_distinct_counts_normalize_nan_and_signed_zero(spark):
    df = table(spark, "x double", NAN, -NAN, 0.0, -0.0, None)
    assert values(df, CountDistinct("x"), ApproxCountDistinct("x")) == [2, 2]


def test_empty_input_yields_zero_counts_and_fails_other_metrics(spark):
    df = table(spark, "x double, y double")
    count_analyzers = (Size(), CountDistinct("x"), ApproxCountDistinct("x"))
    ratio_analyzers = (Completeness("x"), NonNegative("x"), Uniqueness("x"))
    failing_analyzers = (*ratio_analyzers, Mean("x"), Correlation("x", "y"))
    assert values(df, *count_analyzers, *failing_analyzers) == [0] * 3 + [None] * 5


def test_metrics_on_all_null_column(spark):
    df = table(spark, "x double", None, None)
    assert values(
        df, Completeness("x"), NonNegative("x"), Uniqueness("x"), Mean("x")
    ) == [
        0,
        1,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("analyzer", "cause"),
    [
        (Completeness("gone"), "no column gone"),
        (CountDistinct("t", "gone"), "no column gone"),
        (Mean("t"), "a string column"),
        (NonNegative("flag"), "a boolean column"),
        (Compliance("rule", "gone > 0"), "can't be evaluated"),
        (Compliance("rule", "t >"), "can't be evaluated"),
        (Compliance("rule", "length(t)"), "can't be evaluated"),
        (Compliance("rule", "count(*) > 0"), "can't be evaluated"),
    ],
)
def test_invalid_analyzer_fails_without_affecting_others(spark, analyzer, cause):
    df = table(spark, "t string, flag boolean", ("1", True))
    failed_metric, size_metric = analyze(df, [analyzer, Size()]).collect()
    assert (failed_metric.success, failed_metric.value) == (False, 0)
    assert cause in failed_metric.cause
    assert (size_metric.success, size_metric.value, size_metric.cause) == (
        True,
        1,
        None,
    )


def test_null_predicate_is_non_compliant_and_counted_in_denominator(spark):
    df = table(spark, "x int", 1, 0, None, 2)
    assert values(df, Compliance("it's ${positive}", "x > 0 -- strictly")) == [0.5]


def test_non_negative_requires_plain_decimal_strings(spark):
    df = table(
        spark,
        "x string",
        "5",
        "0.0",
        "-0",
        None,
        "-1",
        "1e3",
        " 5",
        "5\n",
        "NaN",
        "n/a",
    )
    assert values(df, NonNegative("x")) == [0.4]


def test_mean_avoids_bigint_overflow_but_fails_on_nan(spark):
    df = table(spark, "n bigint, x double", (2**62, NAN), (2**62, 1.0), (2**62, 2.0))
    assert values(df, Mean("n"), Mean("x")) == [2**62, None]


def test_correlation_uses_complete_pairs_and_is_shift_invariant(spark):
    x, y = [1, 4, 2, 9, 7], [3, 3, 8, 1, 0]
    pairs = [(10**9 + a, b) for a, b in zip(x, y)]
    df = table(spark, "x bigint, y int", *pairs, (None, 99), (5, None))
    expected = [pytest.approx(np.corrcoef(x, y)[0, 1])]
    assert values(df, Correlation("x", "y")) == expected
    assert (
        collect_rows(compute_correlations(df, ["x", "y"]), METRIC_VALUE_EXPR)
        == expected
    )


def test_correlation_with_constant_column_fails_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "id", "0.1D AS c", "if(id = 5, 1, NULL) AS lone"
    )
    assert values(df, Correlation("id", "c"), Correlation("id", "lone")) == [None, None]


def test_profiles_unusual_column_names_and_types(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, NULL AS `c``d e`, 1.5BD AS readings, X'00' AS label, map(1, 2) AS value"
    )
    assert collect_rows(profile_columns(df), "column_name", "position", "filled") == [
        ("a.b", 1, 1),
        ("c`d e", 2, 0),
        ("readings", 3, 1),
        ("label", 4, 1),
        ("value", 5, 1),
    ]


def test_deduplicates_analyzers_and_accepts_empty_analyzer_list(spark):
    df = table(spark, "x int", 1)
    metrics_df = analyze(df, [Size(), Size(), Mean("y")])
    assert collect_rows(successful(metrics_df)) == [("Dataset", "*", "Size", 1)]
    assert collect_rows(analyze(df, [])) == []


def test_expected_group_without_rows_is_measured_as_empty(spark):
    df = table(spark, "g int, x int", (1, 5))
    groups_df = table(spark, "g int", 1, 2)
    metrics_df = measure(df, [Size(), Uniqueness("x")], ["g"], groups_df)
    assert collect_sorted(metrics_df, "g", "readings.value", "readings.success") == [
        (1, [1, 1], [True, True]),
        (2, [0, 0], [True, False]),
    ]


def test_analyzers_share_at_most_two_column_pruned_scans(spark, sample_tables):
    users_df = read_table(spark, sample_tables, "avro_users")
    assert physical_plan(profile(users_df, ["location"])).count("FileScan") == 1
    analyzers = [
        Size(),
        Mean("salary"),
        Uniqueness("id"),
        Uniqueness("cc"),
        CountDistinct("id", "cc"),
    ]
    plan = physical_plan(analyze(users_df, analyzers))
    assert plan.count("FileScan") == 2
    assert "comments" not in plan


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "", "g"]), st.none() | st.integers(-2, 4))
    ),
    st.integers(1, 5),
)
def test_grouped_metrics_match_reference_for_any_partitioning(
    spark, records, num_partitions
):
    expected = []
    for group in {group for group, _ in records}:
        group_values = [x for key, x in records if key == group]
        value_counts = Counter(x for x in group_values if x is not None)
        unique_count = list(value_counts.values()).count(1)
        expected += [
            (group, "Completeness", value_counts.total() / len(group_values)),
            (
                group,
                "Uniqueness",
                unique_count / value_counts.total() if value_counts else None,
            ),
        ]
    df = table(spark, "g string, x int", *records).repartition(num_partitions)
    metrics_df = analyze(df, [Completeness("x"), Uniqueness("x")], ["g"])
    assert collect_sorted(metrics_df, "g", "name", METRIC_VALUE_EXPR) == sorted(
        expected, key=repr
    )
