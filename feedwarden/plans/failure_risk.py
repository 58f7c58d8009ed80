"""Predict whether a location's next batch will fail a check.

Failures occur in streaks, and some sources fail more often than others. The model is a table of
failure rates by feature vector (``situation``): whether the previous run failed, the historical
failure rate, and the streak length. Each rate is smoothed toward that of the next shorter feature
prefix, which stabilizes estimates for rare combinations. Training only counts outcomes per prefix,
so it takes one pass at any scale and is deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from feedwarden.functions.columns import collection_literal
from feedwarden.functions.results import check_failed
from feedwarden.operators.ordering import RunningAggregate, with_running_aggregates
from feedwarden.plans.ledger import RUN_KEY, deduplicate_runs, with_last_checkpoint
from feedwarden.sources.tables import StoredTable
from feedwarden.workspace import collect_bounded, create_local_dataframe, materialize

# Smoothing weight of the prior (the parent prefix's failure rate), as a pseudo-count of runs.
PRIOR_RUNS = 50
_MAX_STREAK_LENGTH = 3
_FAILURE_RATE_BUCKETS = 5
_MAX_FEATURE_COMBINATIONS = 100
_DEFAULT_PROBABILITY = 0.5
_MODEL_SCHEMA = (
    StructType().add("situation", ArrayType(IntegerType())).add("probability", "double")
)


def get_run_outcomes(ledger: DataFrame, check_name: str) -> DataFrame:
    """Return one row per run, indicating whether it ``failed`` the check."""
    outcomes = ledger.select(
        *RUN_KEY, "run_timestamp", check_failed(check_name).alias("failed")
    )
    return deduplicate_runs(outcomes).drop("run_timestamp")


def with_history_features(outcomes: DataFrame) -> DataFrame:
    """Add a feature vector (``situation``) to `get_run_outcomes` rows, using only earlier runs.

    It is an array of small integers, most predictive first, and is empty for a first run.
    """
    aggregates = {
        "earlier_runs": RunningAggregate(F.sum, F.lit(1)),
        "earlier_failures": RunningAggregate(F.sum, F.expr("int(failed)")),
        "last_failure": RunningAggregate(
            F.max, F.expr("if(failed, new_checkpoint, NULL)")
        ),
        "last_pass": RunningAggregate(
            F.max, F.expr("if(failed, NULL, new_checkpoint)")
        ),
    }
    history = with_running_aggregates(
        outcomes,
        ["location"],
        F.col("new_checkpoint"),
        aggregates,
        include_current=False,
    ).selectExpr("*", "coalesce(last_failure, 0L) - coalesce(last_pass, 0L) AS lead")
    features = F.array(
        F.expr("int(lead > 0)"),
        F.expr(f"int({_FAILURE_RATE_BUCKETS} * earlier_failures / (earlier_runs + 2))"),
        F.expr(f"int(least(abs(lead), {_MAX_STREAK_LENGTH}))"),
    )
    feature_vector = F.when(F.col("earlier_runs") > 0, features).otherwise(F.array())
    return history.select(*RUN_KEY, "failed", feature_vector.alias("situation"))


def train(examples: DataFrame) -> DataFrame:
    """Estimate a smoothed failure ``probability`` for each feature vector and its prefixes."""
    counts = (
        examples.select("failed", F.explode(_feature_prefixes()).alias("situation"))
        .groupBy("situation")
        .agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures"))
    )
    rates: dict[tuple[int, ...], float] = {}
    sorted_counts = sorted(
        collect_bounded(counts, _MAX_FEATURE_COMBINATIONS, "situations")
    )
    for prefix, run_count, failure_count in sorted_counts:
        prior, weight = (
            (rates[*prefix[:-1]], PRIOR_RUNS) if prefix else (_DEFAULT_PROBABILITY, 1)
        )
        rates[*prefix] = (failure_count + weight * prior) / (run_count + weight)
    model_rows = [
        {"situation": prefix, "probability": rate} for prefix, rate in rates.items()
    ]
    return create_local_dataframe(examples.sparkSession, model_rows, _MODEL_SCHEMA)


def _feature_prefixes() -> Column:
    """Return all prefixes of ``situation``, from the full vector down to the empty one."""
    return F.expr(
        "transform(sequence(size(situation), 0), n -> slice(situation, 1, n))"
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the failure ``probability`` of the longest feature prefix found in the model."""
    model_rows = [
        row.asDict()
        for row in collect_bounded(model, _MAX_FEATURE_COMBINATIONS, "situations")
    ]
    rates = F.map_from_entries(
        collection_literal(model_rows, f"array<{_MODEL_SCHEMA.simpleString()}>")
    )
    matched_rates = F.array_compact(
        F.transform(_feature_prefixes(), lambda prefix: rates[prefix])
    )
    return examples.withColumn(
        "probability", F.coalesce(F.get(matched_rates, 0), F.lit(_DEFAULT_PROBABILITY))
    )


def predict_latest_runs(
    ledger: DataFrame, check_name: str, model_path: str
) -> DataFrame:
    """Train and store a model on all but each location's latest run, then score that run."""
    examples = materialize(
        with_last_checkpoint(
            with_history_features(get_run_outcomes(ledger, check_name)), ledger
        )
    )
    model_table = StoredTable(ledger.sparkSession, model_path)
    model_table.replace(train(examples.filter("new_checkpoint < last_checkpoint")))
    holdout_df = examples.filter(
        "new_checkpoint = last_checkpoint AND size(situation) > 0"
    )
    return score(holdout_df, model_table.read()).select(
        *RUN_KEY, "failed", "probability"
    )


def predict_next_batches(ledger: DataFrame, check_name: str) -> DataFrame:
    """Train on all runs, then score each location's next batch."""
    next_runs_df = ledger.groupBy("location").agg(
        F.expr("max(new_checkpoint) + 1 AS new_checkpoint")
    )
    outcomes = get_run_outcomes(ledger, check_name).unionByName(
        next_runs_df, allowMissingColumns=True
    )
    examples = materialize(with_history_features(outcomes))
    model = train(examples.filter("failed IS NOT NULL"))
    return score(examples.filter("failed IS NULL"), model).select(
        *RUN_KEY, "probability"
    )
