"""Data quality gates that keep invalid records or entire batches from downstream consumers."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.functions.results import overall_status, row_count
from feedwarden.operators.analyzers import Analyzer, Completeness, RatioAnalyzer, Size
from feedwarden.operators.checks import Constraint, Level, Suite, is_one
from feedwarden.operators.csv_records import find_bad_records
from feedwarden.operators.joins import lookup_join
from feedwarden.operators.json_lines import find_corrupt_lines, parse_objects
from feedwarden.operators.ordering import first_per_key
from feedwarden.operators.verification import evaluate_checks, compute_check_metrics
from feedwarden.schemas import BATCH_KEY
from feedwarden.sources.formats import Paths, read_files, write_and_reread, write_files
from feedwarden.sources.tables import CommitLog
from feedwarden.workspace import materialize


def get_row_rules(df: DataFrame, checks: Suite) -> list[RatioAnalyzer]:
    """Extract row-level rules, skipping size, uniqueness and ratios not required to be 100%."""
    analyzers: list[Analyzer] = []
    for constraint in (
        constraint for check in checks for constraint in check.constraints
    ):
        if not isinstance(constraint, Constraint):
            analyzers += map(Completeness, df.columns)
        elif constraint.assertion is is_one:
            analyzers.append(constraint.analyzer)
    rules = [
        rule for rule in dict.fromkeys(analyzers) if isinstance(rule, RatioAnalyzer)
    ]
    if errors := [error for rule in rules if (error := rule.obstacle(df))]:
        raise ValueError(" ".join(errors))
    return rules


def quarantine_records(
    records: DataFrame, checks: Suite, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid records to separate Parquet datasets and return the invalid ones.

    Each quarantined record has a ``broken`` array of the rules it violated; see `get_row_rules`.
    """
    conditions = [
        (rule.instance, F.expr(rule.condition(records)).eqNullSafe(True))
        for rule in get_row_rules(records, checks)
    ]
    is_valid = reduce(and_, (passed for _, passed in conditions), F.lit(True))
    violations = F.array_compact(
        F.array(*(F.when(~passed, label) for label, passed in conditions))
    )
    invalid_df = records.filter(~is_valid).withColumn(
        "broken", violations.cast("array<string>")
    )
    write_files(records.filter(is_valid), "parquet", accepted_path)
    return write_and_reread(invalid_df, quarantine_path)


def quarantine_csv(
    records: DataFrame, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Quarantine and return the raw CSV records that don't match their header or `schema`."""
    return write_and_reread(find_bad_records(records, schema), quarantine_path)


def load_json_lines(
    spark: SparkSession, paths: Paths, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Read JSON Lines with `schema`, after appending corrupt lines to `quarantine_path` as text."""
    lines = read_files(spark, "text", paths, lineSep="\n")
    write_files(
        find_corrupt_lines(lines, "value"), "text", quarantine_path, append=True
    )
    return parse_objects(lines, "value", schema)


class BatchPublisher:
    """Publishes batches to a Parquet dataset atomically and idempotently.

    Each `publish` call writes its records and decisions in a single commit, as one ``release``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._releases = CommitLog(spark, folder, "release")

    def records(self) -> DataFrame:
        """Return all published records."""
        return self._releases.read().drop("release")

    def decisions(self) -> DataFrame:
        """Return the latest publish decision for each batch, with its ``validation`` results."""
        history = self._releases.read_attached("decisions")
        return first_per_key(history, BATCH_KEY, [F.desc("release")])

    def publish(self, records: DataFrame, checks: Suite) -> None:
        """Publish each unpublished batch in `records` that passes all Error-level checks.

        Previously rejected batches are revalidated, so they are published once they are fixed.
        """
        last_release = self._releases.last_number()
        verification = evaluate_checks(
            compute_check_metrics(records, checks, [Size()], BATCH_KEY), checks
        )
        decisions = verification.summary.select(
            *BATCH_KEY,
            row_count("profile").alias("row_count"),
            (overall_status() != Level.ERROR.value).alias("published"),
            "validation",
        )
        if last_release is not None:
            existing_decisions = self.decisions()
            decisions = decisions.join(
                existing_decisions.filter("published"), list(BATCH_KEY), "left_anti"
            )
            decisions = decisions.join(
                existing_decisions, decisions.columns, "left_anti"
            )

        release = (last_release or 0) + 1
        decisions = materialize(decisions.withColumn("release", F.lit(release)))
        if last_release is None or not decisions.isEmpty():
            accepted_batches = decisions.filter("published").select(*BATCH_KEY)
            accepted_records = lookup_join(
                records, accepted_batches, BATCH_KEY, "left_semi"
            )
            self._releases.commit(release, accepted_records, {"decisions": decisions})
