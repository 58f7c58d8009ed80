"""Data quality job that loads a JSON dataset once, then counts, profiles and verifies it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.columns import get_column_type
from feedwarden.operators.analyzers import CountDistinct
from feedwarden.operators.checks import Check, Suite
from feedwarden.operators.joins import union_labeled
from feedwarden.operators.metrics import analyze, successful
from feedwarden.operators.nested import describe_schema
from feedwarden.operators.verification import Verification, verify
from feedwarden.schemas import MOVIE_SCHEMA
from feedwarden.sources.formats import read_files, write_files
from feedwarden.workspace import materialize

_log = logging.getLogger(__name__)

MOVIE_CHECKS = (
    Check("Sanity").has_rows().is_non_negative("us_dvd_sales"),
    Check("Uniqueness").is_unique("title").is_unique("us_dvd_sales"),
)


@dataclass(frozen=True)
class Assessment:
    """Materialized results of `assess_json`. Reading them does not rescan the input."""

    schema: DataFrame
    counts: DataFrame
    verification: Verification

    def overview(self) -> DataFrame:
        """Union the results into one table, labeled by ``section``: count, profile or check name."""
        metric_columns = ("name", "instance", "value")
        metrics_by_section = {
            "count": self.counts,
            "profile": self.verification.profile(),
        }
        check_results = self.verification.report().selectExpr(
            "check_name AS section",
            *metric_columns,
            "constraint_status",
            "check_status",
        )
        return (
            union_labeled(metrics_by_section, "section")
            .select("section", *metric_columns)
            .unionByName(check_results, allowMissingColumns=True)
        )


def assess_json(
    spark: SparkSession,
    folder: str,
    checks: Suite,
    *,
    count_distinct: Sequence[str] = (),
    expected_columns: Sequence[str] = (),
) -> Assessment:
    """Infer the schema of a folder of JSON Lines, profile every column and verify the checks.

    JSON writers often omit nulls, so all-null columns can be missing from the inferred schema.
    Missing `expected_columns` are profiled as all null. Parsing dominates the cost, so the parsed
    rows are cached until all results are computed.
    """
    raw_df = read_files(spark, "json", folder)
    _log.info("Inferred the schema of %s:\n%s", folder, raw_df.schema.treeString())
    missing_columns = [
        name for name in expected_columns if get_column_type(raw_df, name) is None
    ]
    cached_df = raw_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    ).persist()
    try:
        return Assessment(
            schema=describe_schema(raw_df),
            counts=materialize(analyze(cached_df, map(CountDistinct, count_distinct))),
            verification=verify(cached_df, checks, with_profile=True).computed(),
        )
    finally:
        cached_df.unpersist()


def assess_movies(spark: SparkSession, folder: str) -> Assessment:
    """Run `assess_json` on a movie catalog with `MOVIE_CHECKS` and a distinct count of genres."""
    return assess_json(
        spark,
        folder,
        MOVIE_CHECKS,
        count_distinct=["major_genre"],
        expected_columns=MOVIE_SCHEMA.names,
    )


class ResultArchive:
    """An append-only archive of verification results, stored as three JSON datasets."""

    _METRICS = "entity STRING, instance STRING, name STRING, value DOUBLE"
    SCHEMAS = {
        "metrics": _METRICS,
        "verifications": _METRICS,
        "checkresults": """
            check_name STRING, check_level STRING, check_status STRING, constraint_name STRING,
            constraint_status STRING, constraint_message STRING, instance STRING""",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def append(self, verification: Verification) -> None:
        """Append the profile, verified metrics and check results of a table-level verification."""
        verification = verification.computed()
        results = {
            "metrics": successful(verification.profile()),
            "verifications": verification.metrics(),
            "checkresults": verification.report().drop("name", "value"),
        }
        for dataset, df in results.items():
            write_files(df, "json", f"{self.folder}/{dataset}", append=True)

    def read(self, dataset: str) -> DataFrame:
        """Read all archived rows of `dataset`, which must be a key of `SCHEMAS`."""
        return read_files(
            self.spark, "json", f"{self.folder}/{dataset}", self.SCHEMAS[dataset]
        )
