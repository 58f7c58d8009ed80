"""Tests comparing approximate distinct counts to exact counts, and predictions to held-out runs."""

from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedwarden import ApproxCountDistinct, analyze
from feedwarden.operators.batches import cumulative_distinct, key_sketches
from feedwarden.plans.failure_risk import predict_latest_runs, predict_next_batches
from feedwarden.plans.ledger import with_last_checkpoint
from feedwarden.queries import sql_parts
from feedwarden.queries.deliveries import approx_distinct_cumulative
from feedwarden.queries.profiles import approx_distinct_profile, review_analysis_run
from feedwarden.queries.trends import next_batch_risk, predict_check_failure
from feedwarden.schemas import USER_COLUMNS
from feedwarden.sources.formats import read_table
from tests.comparison import run_duckdb
from tests.helpers import collect_sorted, collect_rows

OUTCOMES_SQL = f"""
WITH {sql_parts.RUNS_CTE}
SELECT location, new_checkpoint, count(*) OVER (PARTITION BY location) AS runs,
       new_checkpoint = max(new_checkpoint) OVER (PARTITION BY location) AS held_out,
       len([v FOR v IN validation IF v.check_name = 'Salary positive' AND NOT v.check_success]) > 0
           AS failed
FROM runs"""


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count) if count else 0)


def test_distinct_profile_is_close_to_exact(spark, tables):
    non_null_values = defaultdict(list)
    for user in pq.read_table(f"{tables}/avro_users.parquet").to_pylist():
        for name in USER_COLUMNS:
            non_null_values[user["location"], name] += (
                [] if user[name] is None else [repr(user[name])]
            )
    assert sorted(collect_rows(approx_distinct_profile(spark, tables))) == [
        (*key, len(values), approx_count(len(set(values))))
        for key, values in sorted(non_null_values.items())
    ]


def test_estimate_does_not_depend_on_order_or_partitioning(spark):
    input_dfs = (spark.range(0, 200_000, 1, 1), spark.range(199_999, -1, -1, 300))
    first, second = (
        collect_rows(analyze(df, [ApproxCountDistinct("id")]), "value")
        for df in input_dfs
    )
    assert first == second == [approx_count(200_000)]


def test_cumulative_estimates_are_close_to_exact(spark, tables):
    batches = run_duckdb(
        f"""WITH {sql_parts.BATCHED_CTE}
            SELECT location, batch, list(id) AS ids FROM batched GROUP BY ALL ORDER BY ALL""",
        tables,
    )
    cumulative_ids, expected = defaultdict(set), []
    for location, batch, ids in zip(*batches.to_pydict().values()):
        non_null_ids = [key for key in ids if key is not None]
        cumulative_ids[location] |= set(non_null_ids)
        counts = (
            len(non_null_ids),
            approx_count(len(set(non_null_ids))),
            approx_count(len(cumulative_ids[location])),
        )
        expected.append((location, batch, *counts))
    assert sorted(collect_rows(approx_distinct_cumulative(spark, tables))) == expected


def test_sketch_merge_is_lossless_across_sparse_batch_numbers(spark):
    records_df = spark.range(150_000).selectExpr(
        "'a' AS location",
        "id DIV 30000 * 3000 AS batch",
        "if(id < 30000, NULL, id % 70000) AS id",
    )
    estimates = collect_rows(
        cumulative_distinct(key_sketches(records_df, "id")).orderBy("batch")
    )
    exact_counts = (0, 30_000, 60_000, 70_000, 70_000)
    assert [row[-1] for row in estimates] == [
        approx_count(count) for count in exact_counts
    ]
    assert [estimates[-1][-1]] == collect_rows(
        analyze(records_df, [ApproxCountDistinct("id")]), "value"
    )


def test_review_analysis_matches_exact_metrics(spark, tables):
    (exact_metrics,) = run_duckdb(
        """SELECT count(*), count(review_id) / count(*), avg(stars),
                  count(*) FILTER (stars >= 4) / count(*), corr(total_votes, stars),
                  corr(total_votes, helpful_votes), count(DISTINCT review_id)
           FROM (SELECT *, if(isfinite(star_rating), star_rating, NULL) AS stars FROM reviews)""",
        tables,
    ).to_pylist()
    *values, distinct_count = exact_metrics.values()
    assert collect_rows(review_analysis_run(spark, tables), "value", "estimate") == [
        *((pytest.approx(value), None) for value in values),
        (None, approx_count(distinct_count)),
    ]


def test_every_location_with_prior_runs_has_a_prediction(spark, tables):
    expected = [
        (
            run["location"],
            run["new_checkpoint"],
            run["failed"],
            pytest.approx(0.5, abs=0.5),
        )
        for run in run_duckdb(f"{OUTCOMES_SQL} ORDER BY location", tables).to_pylist()
        if run["held_out"] and run["runs"] > 1
    ]
    assert sorted(collect_rows(predict_check_failure(spark, tables))) == expected


def test_predictions_outperform_failure_rate_baseline(spark, large_tables):
    runs = run_duckdb(OUTCOMES_SQL, large_tables).to_pylist()
    base_rate = fmean(run["failed"] for run in runs if not run["held_out"])
    predictions = collect_rows(
        predict_check_failure(spark, large_tables), "failed", "probability"
    )
    brier_score = fmean(
        (probability - failed) ** 2 for failed, probability in predictions
    )
    assert len(predictions) >= 300
    assert brier_score <= 0.9 * fmean(
        (base_rate - failed) ** 2 for failed, _ in predictions
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_tables, tmp_path):
    ledger_df = read_table(spark, sample_tables, "run_ledger")
    flipped = F.transform(
        "validation", lambda v: v.withField("check_success", ~v["check_success"])
    )
    flipped_ledger_df = with_last_checkpoint(ledger_df, ledger_df).withColumn(
        "validation",
        F.when(F.expr("new_checkpoint = last_checkpoint"), flipped).otherwise(
            F.col("validation")
        ),
    )
    before_df = predict_latest_runs(ledger_df, "Salary positive", str(tmp_path / "a"))
    after_df = predict_latest_runs(
        flipped_ledger_df.repartition(5), "Salary positive", str(tmp_path / "b")
    )
    assert collect_sorted(
        before_df, "location", "probability", "failed"
    ) == collect_sorted(after_df, "location", "probability", "NOT failed")


def test_forecast_from_prior_runs_matches_held_out_prediction(spark, tables):
    ledger_df = read_table(spark, tables, "run_ledger")
    prior_runs_df = with_last_checkpoint(ledger_df, ledger_df).filter(
        "new_checkpoint < last_checkpoint"
    )
    columns = ("location", "probability")
    forecast_df = predict_next_batches(prior_runs_df, "Salary positive")
    assert collect_sorted(forecast_df, *columns) == collect_sorted(
        predict_check_failure(spark, tables), *columns
    )


def test_every_location_has_a_forecast_for_next_checkpoint(spark, odd_tables):
    latest_runs = (
        run
        for run in run_duckdb(OUTCOMES_SQL, odd_tables).to_pylist()
        if run["held_out"]
    )
    assert dict(
        collect_rows(next_batch_risk(spark, odd_tables), "location", "new_checkpoint")
    ) == {run["location"]: run["new_checkpoint"] + 1 for run in latest_runs}
