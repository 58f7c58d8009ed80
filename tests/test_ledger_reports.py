"""Ledger reports and learned expectations, tested on run histories small enough to verify by hand."""

from datetime import UTC, datetime

import pytest

from feedwarden import Completeness, Mean, NonNegative
from feedwarden.plans.expectations import (
    apply_suite,
    check_latest_runs,
    forecast_sizes,
    learn_suite,
)
from feedwarden.plans.history import incidents, metric_series
from feedwarden.plans.ledger import audit
from feedwarden.schemas import LEDGER_SCHEMA
from feedwarden.workspace import create_local_dataframe
from tests.helpers import collect_sorted, collect_rows, table


def from_epoch_seconds(second: int) -> datetime:
    return datetime.fromtimestamp(second, UTC)


def run(
    checkpoint: int, second: int | None = None, *, size: float = 1, passed: bool = True
) -> dict:
    return {
        "location": "a",
        "datatype": "csv",
        "new_checkpoint": checkpoint,
        "run_timestamp": from_epoch_seconds(
            checkpoint * 10 if second is None else second
        ),
        "input_files": [f"a/u{checkpoint}.csv"],
        "metrics": [{"name": "Size", "instance": "*", "success": True, "value": size}],
        "validation": [{"check_name": "Sign", "check_success": passed}],
    }


def test_previous_metric_skips_failed_and_missing_metrics(spark):
    failed_metric = {"name": "Size", "instance": "*", "success": False, "value": 0}
    null_key_overrides = {
        "location": None,
        "metrics": [{"success": True, "value": 8}, None],
    }
    runs = [
        *[run(1, size=1)] * 2,
        run(2, 20, size=9),
        run(2, 21, size=2),
        run(3) | {"metrics": [failed_metric]},
        run(127, size=None),
        run(128, 5, size=3),
        run(300) | {"metrics": []},
        run(5000) | {"metrics": None},
        run(9000, size=4),
        run(1) | null_key_overrides,
        run(200) | null_key_overrides,
    ]
    series_df = metric_series(
        create_local_dataframe(spark, runs, LEDGER_SCHEMA)
    ).orderBy("location", "new_checkpoint")
    assert collect_rows(
        series_df, "new_checkpoint", "value", "previous_checkpoint", "previous_value"
    ) == [
        (1, 8, None, None),
        (200, 8, 1, 8),
        (1, 1, None, None),
        (2, 2, 1, 1),
        (127, None, 2, 2),
        (128, 3, 127, None),
        (9000, 4, 128, 3),
    ]
    assert (
        collect_rows(metric_series(create_local_dataframe(spark, [], LEDGER_SCHEMA)))
        == []
    )


def test_only_a_passing_run_ends_an_incident(spark):
    failed_runs = [run(checkpoint, passed=False) for checkpoint in (2, 3, 5000, 9000)]
    superseded_run = run(3, second=1)
    ledger_df = create_local_dataframe(
        spark, [run(1), *failed_runs, superseded_run, run(5001)], LEDGER_SCHEMA
    )
    columns = (
        "first_checkpoint",
        "last_checkpoint",
        "runs",
        "unix_seconds(recovered_at)",
    )
    assert collect_sorted(incidents(ledger_df), *columns) == [
        (2, 5000, 3, 50_010),
        (9000, 9000, 1, None),
    ]


def test_audit_reports_each_finding_type(spark):
    runs = [
        run(2),
        run(3),
        run(3),
        run(4),
        run(4, second=99),
        run(5, second=40),
        run(7),
    ]
    assert collect_sorted(
        audit(create_local_dataframe(spark, runs, LEDGER_SCHEMA)),
        "new_checkpoint",
        "finding",
    ) == [
        (2, "gap"),
        (3, "repeated"),
        (4, "rerun"),
        (5, "clock"),
        (7, "gap"),
    ]


def test_anomaly_bounds_are_computed_without_latest_value(spark, tmp_path):
    sizes = enumerate([8, 8, 10, 12, 12, 17], start=1)
    ledger_df = create_local_dataframe(
        spark, [run(checkpoint, size=size) for checkpoint, size in sizes], LEDGER_SCHEMA
    )
    result_df = check_latest_runs(ledger_df, str(tmp_path))
    assert collect_rows(
        result_df, "trained_on", "lower_bound", "upper_bound", "value", "anomalous"
    ) == [(5, pytest.approx(4), pytest.approx(16), 17, True)]


def test_forecasts_linear_growth_exactly(spark):
    linear_runs = [
        run(checkpoint, size=10**9 + 7_654_321 * checkpoint)
        for checkpoint in (1, 2, 4, 7, 11, 12)
    ]
    ledger_df = create_local_dataframe(
        spark, [*linear_runs, run(13, size=0)], LEDGER_SCHEMA
    )
    assert collect_rows(forecast_sizes(ledger_df)) == [
        ("a", 6, 14, 10**9 + 7_654_321 * 14, 0)
    ]


def test_threshold_is_truncated_from_exact_ratio(spark):
    """In floating point, 0.29 * 100 is slightly less than 29."""
    baseline_df = spark.range(100).selectExpr("if(id < 29, 1, NULL) AS x")
    suite = learn_suite(baseline_df, [Completeness("x"), NonNegative("x")])
    incoming_df = spark.range(2000).selectExpr(
        "id % 2 AS sender", "if(id < 579, 1, NULL) AS x"
    )
    assert collect_sorted(
        apply_suite(incoming_df, suite, ["sender"]), "sender", "threshold", "passed"
    ) == [
        (0, 0.29, True),
        (0, 1, True),
        (1, 0.29, False),
        (1, 1, True),
    ]


def test_learn_suite_rejects_non_ratio_metrics(spark):
    with pytest.raises(ValueError, match="No threshold"):
        learn_suite(spark.range(1), [Mean("id")])
