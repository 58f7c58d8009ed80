"""Tests for data quality checks, verification results and result views."""

import pytest
from pyspark.sql import functions as F

from feedwarden import Check, Level, Mean, default_suite, verify
from feedwarden.plans.quality import MOVIE_CHECKS
from feedwarden.schemas import LEDGER_SCHEMA
from tests.helpers import collect_rows, table

SUCCESS_COLUMNS = ("constraint_metric.success", "constraint_success", "check_success")


def test_movie_checks_fail_on_duplicate_titles(spark):
    """3,152 titles occur once, 24 occur twice and one is null."""
    movies = spark.range(3201).selectExpr(
        "CASE WHEN id < 48 THEN string(id DIV 2) WHEN id < 3200 THEN string(id) END AS title",
        "if(id < 500, id, NULL) AS us_dvd_sales",
    )
    verification = verify(movies, MOVIE_CHECKS).computed()
    validations = verification.validations()

    assert collect_rows(validations, "constraint_name") == [
        "SizeConstraint(Size(None))",
        "ComplianceConstraint(Compliance("
        "us_dvd_sales is non-negative,COALESCE(us_dvd_sales, 0.0) >= 0,None))",
        "UniquenessConstraint(Uniqueness(List(title),None))",
        "UniquenessConstraint(Uniqueness(List(us_dvd_sales),None))",
    ]
    assert collect_rows(
        validations, "constraint_metric.value", *SUCCESS_COLUMNS, "constraint_message"
    ) == [
        (3201, True, True, True, None),
        (1, True, True, True, None),
        (
            0.985,
            True,
            False,
            False,
            "Value: 0.985 does not meet the constraint requirement!",
        ),
        (1, True, True, False, None),
    ]
    assert collect_rows(verification.report(), "check_status", "constraint_status") == [
        ("Success", "Success"),
        ("Success", "Success"),
        ("Error", "Failure"),
        ("Error", "Success"),
    ]
    assert collect_rows(verification.status()) == ["Error"]


def test_default_suite_checks_size_salary_and_completeness_per_column(spark):
    df = table(
        spark, "id int, `pay %s` double", (1, -1.0), (2, 0.0), (3, None), (4, 5.0)
    )
    assert collect_rows(verify(df, default_suite("pay %s")).brief()) == [
        ("Size nonzero", "*", 4, True, True),
        ("Salary positive", "pay %s is non-negative", 0.75, False, False),
        ("Fields complete", "id", 1, True, False),
        ("Fields complete", "pay %s", 0.75, False, False),
    ]


def test_failed_metric_is_not_treated_as_zero_by_assertion(spark):
    check = Check("Low").has(Mean("gone"), lambda mean: mean < 1)
    validations = verify(table(spark, "x int", 1), [check]).validations()
    assert collect_rows(validations, *SUCCESS_COLUMNS, "constraint_message") == [
        (False, False, False, "The input has no column gone.")
    ]


def test_assertion_evaluating_to_null_fails(spark):
    check = Check("Unsure").has_size(lambda size: size > F.lit(None))
    assert collect_rows(verify(table(spark, "x int", 1), [check]).status()) == ["Error"]


def test_status_reflects_most_severe_failed_check(spark):
    df = table(spark, "g int, x int", (1, 1), (2, None), (3, -1), (4, -1), (4, None))
    checks = [
        Check("Filled", Level.WARNING).is_complete("x"),
        Check("Sign").is_non_negative("x"),
    ]
    verification = verify(df, checks, ["g"])
    assert dict(collect_rows(verification.status())) == {
        1: "Success",
        2: "Warning",
        3: "Error",
        4: "Error",
    }
    assert collect_rows(verification.report().filter("g = 2"), "check_status") == [
        "Warning",
        "Success",
    ]


def test_shared_metric_is_listed_once_even_when_assertion_fails(spark):
    checks = [
        Check("A").is_complete("x"),
        Check("B").is_complete_everywhere().is_unique("gone"),
    ]
    metrics = verify(table(spark, "x int", 1, None), checks).metrics()
    assert collect_rows(metrics) == [("Column", "x", "Completeness", 0.5)]


def test_checks_with_same_name_are_evaluated_independently(spark):
    checks = [Check("Same").has_rows(), Check("Same").satisfies("never", "false")]
    assert collect_rows(
        verify(table(spark, "x int", 1), checks).brief(), "check_success"
    ) == [True, False]


def test_packed_arrays_match_ledger_schema(spark):
    packed = verify(
        table(spark, "x int", 1), [Check("All").is_complete_everywhere()]
    ).packed()
    assert packed.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LEDGER_SCHEMA[-2:]
    ]


@pytest.mark.parametrize("checks", [[], [Check("Empty")]])
def test_verify_raises_without_constraints(spark, checks):
    with pytest.raises(ValueError, match="needs"):
        verify(table(spark, "x int", 1), checks)
