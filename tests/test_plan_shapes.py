"""Physical plan properties that the library's scalability depends on."""

import re
from unittest.mock import patch

import pytest

from feedwarden.plans.history import get_check_outcomes
from feedwarden.plans.ledger import deduplicate_runs
from feedwarden.queries import deliveries, launches, nested, profiles, raw_text, trends
from feedwarden.queries.verifications import default_suite_rows, unique_keys_by_batch
from feedwarden.sources.formats import read_table
from feedwarden.workspace import materialize, session_settings
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, sample_tables):
    """Yield a function that returns a query's physical plan with untruncated read schemas."""
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda query: physical_plan(query(spark, sample_tables))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (launches.file_manifest, 0),
        (launches.flatten_ledger_validations, 0),
        (nested.expand_given_keys, 0),
        (raw_text.flatten_colors_json, 0),
        (deliveries.preview_rows, 0),
        (default_suite_rows, 1),
        (profiles.approx_distinct_profile, 1),
        (profiles.review_analysis_run, 1),
        (profiles.distinct_counts, 2),
        (unique_keys_by_batch, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, shuffles)


def test_sql_predicate_is_pushed_down_to_scan(plan_of):
    assert "LessThan(salary,0.0)" in plan_of(deliveries.sql_negative_salaries)


def incident_input(spark, folder):
    return get_check_outcomes(read_table(spark, folder, "run_ledger"))


@pytest.mark.parametrize(
    "query",
    [trends.constraint_failure_rates, incident_input, launches.ledger_latest_rows],
)
def test_ledger_reports_prune_unused_nested_fields(plan_of, query):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(query))
    assert schemas
    assert not [
        schema for schema in schemas if "message" in schema or "metrics" in schema
    ]


def test_ledger_rows_are_partially_deduplicated_before_shuffle(spark, sample_tables):
    plan = physical_plan(
        deduplicate_runs(read_table(spark, sample_tables, "run_ledger"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [trends.metric_history, trends.failure_streaks, launches.ledger_chain_audit],
)
def test_no_window_is_partitioned_by_location_alone(plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    per_run_pattern = re.compile(r"location#\d+, new_checkpoint#\d+, run_timestamp")
    assert windows
    assert all(
        "_block" in window or per_run_pattern.match(window) for window in windows
    )


def test_previous_metric_lookup_avoids_shuffling_all_exploded_rows(plan_of):
    with patch(
        "feedwarden.operators.ordering.materialize", wraps=materialize
    ) as materialize_spy:
        cross_block_plan = plan_of(trends.metric_history)
    within_block_plan = physical_plan(*materialize_spy.call_args.args).rpartition(
        "Initial Plan"
    )[2]
    post_explode_plan, pre_explode_plan = within_block_plan.split("Generate")
    assert "Window" in post_explode_plan
    assert "Exchange" not in post_explode_plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", pre_explode_plan)
    shuffle_input_plan = cross_block_plan.partition("Exchange")[2]
    assert (
        len(re.findall(r"Filter.*isnull\(previous", shuffle_input_plan))
        == shuffle_input_plan.count("Scan")
        > 0
    )
