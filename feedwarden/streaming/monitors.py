"""Monitoring tables maintained by streaming aggregations.

Monitors don't use watermarks: late rows are always counted, so state can never be evicted.
Partial aggregation within each task, ahead of the state store, prevents skew from hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwarden.functions.results import failed_checks, overall_status, size_metric
from feedwarden.operators.metrics import profile
from feedwarden.plans.reviews import daily_metrics
from feedwarden.sources.tables import KeyedTable
from feedwarden.streaming.runtime import StreamConfig, start_upsert_stream


@dataclass(frozen=True)
class Monitor:
    """A streaming `aggregate` that is upserted into a table with one row per value of `keys`."""

    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    large_state: bool = False

    def start(
        self, stream: DataFrame, table_folder: str, config: StreamConfig
    ) -> StreamingQuery:
        """Start or resume the streaming query that updates the table in `table_folder`."""
        table = KeyedTable(stream.sparkSession, table_folder, self.keys)
        return start_upsert_stream(
            self.aggregate(stream), table, config, large_state=self.large_state
        )

    def read(self, spark: SparkSession, table_folder: str) -> DataFrame:
        """Read the current snapshot of the table."""
        return KeyedTable(spark, table_folder, self.keys).read()


def _aggregate_sender_profiles(records: DataFrame) -> DataFrame:
    """Compute cumulative size and completeness metrics for each location."""
    metrics = profile(records.drop("file_name", "record_no"), ["location"])
    return metrics.select("location", "name", "instance", "value")


def _find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Find duplicate review ids. The state store holds a row for every id ever seen."""
    return (
        reviews.filter("review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter("occurrences > 1")
    )


def _get_latest_status(ledger: DataFrame) -> DataFrame:
    """Return the status of each location's highest-numbered batch, regardless of arrival order."""
    outcome = F.struct(
        "new_checkpoint",
        "run_timestamp",
        overall_status().alias("status"),
        failed_checks().alias("failed_checks"),
        size_metric()["value"].alias("row_count"),
    )
    by_location = ledger.select("location", outcome.alias("outcome")).groupBy(
        "location"
    )
    return by_location.agg(F.max("outcome").alias("outcome")).select(
        "location", "outcome.*"
    )


SENDER_PROFILES = Monitor(_aggregate_sender_profiles, ["location", "name", "instance"])
DAILY_REVIEWS = Monitor(daily_metrics, ["posted_day"])
DUPLICATE_REVIEWS = Monitor(_find_duplicate_reviews, ["review_id"], large_state=True)
LATEST_STATUS = Monitor(_get_latest_status, ["location"])
