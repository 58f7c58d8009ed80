"""Merge late-arriving files into the metrics of already validated batches.

Size and completeness are based on additive counts, so existing records don't need to be rescanned.
The ledger is not modified.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.results import size_metric
from feedwarden.operators.batches import with_batch
from feedwarden.operators.joins import lookup_join
from feedwarden.operators.metrics import measure, profile_analyzers
from feedwarden.plans.ledger import RUN_KEY, deduplicate_runs
from feedwarden.schemas import FILE_KEY
from feedwarden.sources.tables import KeyedTable, StoredTable
from feedwarden.workspace import materialize

_METRIC_COLUMNS = ("name", "instance")
_FILES_PER_SCAN = 2000


class CorrectedMetrics:
    """A stored table of metrics for all runs, corrected for late-arriving files.

    A second table holds the counts of each late file, computed once. Corrections are always
    derived from these counts and the ledger, so reruns are idempotent. A late file still
    contributes after it is purged, and stops once its batch is revalidated with it as an input.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_counts = StoredTable(spark, f"{folder}/late_files")
        self._metrics = KeyedTable(spark, f"{folder}/metrics", RUN_KEY)

    def read(self) -> DataFrame:
        """Return ``old_value``, ``new_value`` and ``late_rows`` for each run and metric."""
        return self._metrics.read().drop("basis")

    def merge(
        self,
        ledger: DataFrame,
        records: DataFrame,
        columns: Sequence[str],
        file_format: str,
    ) -> None:
        """Merge in `records` from files that match a run's batch but are not among its inputs.

        `columns` are read only for late files that haven't been counted yet, and metrics are
        computed only for new or changed runs. If there are none, nothing is written.
        """
        processed_files = (
            self._file_counts.read() if self._file_counts.exists() else records.limit(0)
        )
        all_files = materialize(
            records.select(*FILE_KEY)
            .union(processed_files.select(*FILE_KEY))
            .distinct()
        )
        late_files = materialize(_find_late_files(ledger, all_files, file_format))

        unprocessed_files = late_files.join(
            processed_files, list(FILE_KEY), "left_anti"
        ).select(*FILE_KEY)
        analyzers = profile_analyzers(columns)
        for file_chunk in batched(unprocessed_files.toLocalIterator(), _FILES_PER_SCAN):
            self._file_counts.append(
                measure(
                    _filter_records_by_files(records, file_chunk), analyzers, FILE_KEY
                )
            )
        if not self._file_counts.exists():
            self._file_counts.append(measure(records.limit(0), analyzers, FILE_KEY))

        stale_runs = _get_correction_basis(ledger, late_files)
        if self._metrics.exists():
            stale_runs = stale_runs.join(
                self._metrics.read(), stale_runs.columns, "left_anti"
            )
        stale_runs = materialize(stale_runs)
        if not (self._metrics.exists() and stale_runs.isEmpty()):
            affected_ledger_rows = lookup_join(ledger, stale_runs, RUN_KEY)
            late_counts = self._file_counts.read().join(late_files, list(FILE_KEY))
            self._metrics.upsert(_apply_corrections(affected_ledger_rows, late_counts))


def _filter_records_by_files(records: DataFrame, files: Sequence[Row]) -> DataFrame:
    """Filter records to the given files, using predicates that Spark pushes down to the scan."""
    for name in FILE_KEY:
        records = records.filter(
            F.col(name).isin(sorted({file[name] for file in files}))
        )
    paths = [f"{file.location}/{file.file_name}" for file in files]
    return records.filter(F.concat_ws("/", *FILE_KEY).isin(paths))


def _get_correction_basis(ledger: DataFrame, late: DataFrame) -> DataFrame:
    """Return each run's ``basis`` (latest timestamp and late file count) for change detection."""
    latest_timestamps = ledger.groupBy(*RUN_KEY).agg(
        F.max("run_timestamp").alias("run_timestamp")
    )
    late_file_counts = late.groupBy(*RUN_KEY).agg(F.count("*").alias("late_files"))
    basis = F.struct("run_timestamp", "late_files").alias("basis")
    return latest_timestamps.join(late_file_counts, list(RUN_KEY), "left").select(
        *RUN_KEY, basis
    )


def _find_late_files(
    ledger: DataFrame, files: DataFrame, file_format: str
) -> DataFrame:
    batch_files = with_batch(files, file_format).selectExpr(
        *FILE_KEY, "batch AS new_checkpoint", "location || '/' || file_name AS path"
    )
    batches = batch_files.select(*RUN_KEY).distinct()
    matching_runs = deduplicate_runs(lookup_join(ledger, batches, RUN_KEY, "left_semi"))
    validated_files = matching_runs.select(
        *RUN_KEY, F.explode("input_files").alias("path")
    )
    return (
        batch_files.join(validated_files, [*RUN_KEY, "path"], "left_anti")
        .join(matching_runs, list(RUN_KEY), "left_semi")
        .drop("path")
    )


def _apply_corrections(ledger: DataFrame, late_counts: DataFrame) -> DataFrame:
    late_totals = (
        late_counts.select(*RUN_KEY, F.inline("readings"))
        .groupBy(*RUN_KEY, *_METRIC_COLUMNS)
        .agg(
            F.sum("measured_rows").alias("late_rows"),
            F.sum("matching_rows").alias("late_filled"),
        )
    )
    original_metrics = (
        deduplicate_runs(ledger)
        .withColumn("size", size_metric()["value"])
        .select(*RUN_KEY, "basis", "size", F.inline("metrics"))
    )
    return lookup_join(
        original_metrics, late_totals, [*RUN_KEY, *_METRIC_COLUMNS], "left"
    ).selectExpr(
        *RUN_KEY,
        *_METRIC_COLUMNS,
        "basis",
        "coalesce(late_rows, 0) AS late_rows",
        "value AS old_value",
        """CASE
            WHEN late_rows IS NULL THEN value
            WHEN name = 'Size' THEN size + late_rows
            ELSE (value * size + late_filled) / (size + late_rows)
        END AS new_value""",
    )
