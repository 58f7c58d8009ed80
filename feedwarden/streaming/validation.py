"""Streaming per-file validation that is not blocked by sequence gaps or late or unnumbered files."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from feedwarden.functions.paths import decode_uri
from feedwarden.operators.checks import Level, Suite
from feedwarden.operators.joins import union_all
from feedwarden.operators.verification import verify
from feedwarden.plans.faults import fault_in, isolate
from feedwarden.plans.file_groups import (
    FILES_PER_SCAN,
    GROUP,
    Groups,
    verify_avro_groups,
    verify_csv_groups,
)
from feedwarden.schemas import FILE_KEY, FILE_LEDGER_SCHEMA, with_types
from feedwarden.sources.deliveries import inspect_files
from feedwarden.sources.formats import file_uri
from feedwarden.sources.landing import Landing, file_name
from feedwarden.sources.storage import Storage
from feedwarden.sources.tables import CommitLog
from feedwarden.streaming.runtime import StreamConfig, read_file_stream, start
from feedwarden.workspace import create_local_dataframe

# The only check reported for a file that could not be verified. Its message gives the cause.
USABLE_CHECK = "File usable"

_FILE_STATUS = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# Path segments that Spark's file listing skips. Spark treats "_a=b" as a partition directory.
_HIDDEN_PATH_PATTERN = r"/([.][^/]*|_[^/=]*)(/|$)"
_FILE_GROUP_SCHEMA = with_types(
    StructType(), **dict.fromkeys((GROUP, *FILE_KEY), StringType())
)
_RESULTS_SCHEMA = StructType(
    [
        _FILE_GROUP_SCHEMA[GROUP],
        FILE_LEDGER_SCHEMA["metrics"],
        FILE_LEDGER_SCHEMA["validation"],
    ]
)

_Verifier = Callable[[Groups], Iterator[DataFrame]]


class StreamingFileValidator:
    """Validates files arriving under a landing root and writes one ledger row per file.

    Each micro-batch is a single ledger commit, so replaying it after a crash is idempotent.
    A ledger is tied to one checkpoint folder and one file format. Each file is read only once,
    so it must appear atomically, for example through a rename that drops a ``.tmp`` suffix.

    Every file is recorded and none blocks the stream. A file that is corrupt or makes the suite
    raise fails `USABLE_CHECK`, and a file outside all locations gets a null location. Spark's file
    source skips names starting with ``_`` or ``.``, so the locations are scanned for these hidden
    files at every start and, for long-running streams, after each micro-batch. Hidden files are
    committed under negative batch IDs.
    """

    def __init__(
        self,
        landing: Landing,
        ledger_folder: str,
        checks: Suite,
        *,
        files_per_batch: int = FILES_PER_SCAN,
    ) -> None:
        if landing.root is None:
            raise ValueError(
                "A stream watches one folder, so the locations need a common root"
            )
        # Fail fast if the suite cannot be planned, instead of reporting a failure for every file.
        verify(landing.spark.range(0), checks)
        self.ledger = CommitLog(
            landing.spark, ledger_folder, "micro_batch", FILE_LEDGER_SCHEMA
        )
        self._spark = landing.spark
        self._landing = landing
        self._checks = checks
        self._files_per_batch = files_per_batch

    def start_avro(self, schema: StructType, config: StreamConfig) -> StreamingQuery:
        """Start or resume validation of ``.avro`` files, reading them with `schema`."""
        verifier = partial(
            verify_avro_groups, self._spark, checks=self._checks, schema=schema
        )
        return self._start("avro", verifier, config)

    def start_csv(self, config: StreamConfig) -> StreamingQuery:
        """Start or resume validation of ``.csv`` files, taking columns from each file's header."""
        verifier = partial(verify_csv_groups, self._spark, checks=self._checks)
        return self._start("csv", verifier, config)

    def _start(
        self, file_format: str, verifier: _Verifier, config: StreamConfig
    ) -> StreamingQuery:
        """Start a single stream that lists files without reading them, to include record-less files."""
        if self.ledger.has(0) and not Storage(self._spark).exists(config.folder):
            # A new stream restarts batch IDs at 0, so its batches would be mistaken for replays.
            raise ValueError(f"{self.ledger.folder} belongs to another progress folder")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.ledger.has(batch_id):
                files_df = inspect_files(
                    self._landing.locate(batch_df), F.lit(file_format)
                )
                self._record(batch_id, files_df.collect(), verifier)
            if config.interval:
                self._record_hidden(file_format, verifier)

        self._record_hidden(file_format, verifier)
        stream_df = read_file_stream(
            self._spark,
            "binaryFile",
            self._landing.root,
            _FILE_STATUS,
            name_pattern=f"*.{file_format}",
            files_per_batch=self._files_per_batch,
        ).select(decode_uri(file_uri()).alias("address"))
        return start(
            self._spark, stream_df.writeStream.foreachBatch(process_batch), config
        )

    def _record_hidden(self, file_format: str, verifier: _Verifier) -> None:
        relative_path = F.substr("address", F.lit(len(self._landing.root) + 1))
        hidden_df = (
            self._landing.listing()
            .filter(
                F.col("path").endswith(f".{file_format}") & (F.col("size_bytes") > 0)
            )
            .filter(relative_path.rlike(_HIDDEN_PATH_PATTERN))
            .select("location", file_name(), "address")
        )
        while True:
            pending_df = hidden_df.join(self.ledger.read(), list(FILE_KEY), "left_anti")
            if not (
                files := inspect_files(
                    pending_df.limit(self._files_per_batch), F.lit(file_format)
                ).collect()
            ):
                return
            self._record(min([0, *self.ledger.numbers()]) - 1, files, verifier)

    def _record(self, batch_id: int, files: Sequence[Row], verifier: _Verifier) -> None:
        files_by_path = {row.file.address: row for row in files}
        file_errors = {
            row.file.address: row.file.damage for row in files if row.file.damage
        }

        def dry_run(paths: Sequence[str]) -> None:
            ledger_df = self._ledger_rows(
                [files_by_path[path] for path in paths], {}, verifier
            )
            ledger_df.write.format("noop").mode("append").save()

        try:
            self.ledger.commit(
                batch_id, self._ledger_rows(files, file_errors, verifier)
            )
        except Exception as error:
            if not fault_in(error):
                raise
            file_errors |= isolate(
                [path for path in files_by_path if path not in file_errors], dry_run
            )
            self.ledger.commit(
                batch_id, self._ledger_rows(files, file_errors, verifier)
            )

    def _ledger_rows(
        self, files: Sequence[Row], file_errors: Mapping[str, str], verifier: _Verifier
    ) -> DataFrame:
        usable_groups = {
            row.file.address: [row.file]
            for row in files
            if row.file.address not in file_errors
        }
        failures = [
            {GROUP: path, "metrics": [], "validation": [_build_failure_result(message)]}
            for path, message in file_errors.items()
        ]
        results_df = union_all(
            [
                *verifier(usable_groups),
                create_local_dataframe(self._spark, failures, _RESULTS_SCHEMA),
            ]
        )
        file_records = [row.asDict() | {GROUP: row.file.address} for row in files]
        # Use a sort-merge join so that Spark coalesces the small shuffle into few output files.
        joined_df = results_df.join(
            create_local_dataframe(self._spark, file_records, _FILE_GROUP_SCHEMA).hint(
                "merge"
            ),
            GROUP,
        )
        return joined_df.withColumn("run_timestamp", F.lit(datetime.now(UTC))).select(
            FILE_LEDGER_SCHEMA.names
        )


def _build_failure_result(message: str) -> dict:
    return {
        "check_name": USABLE_CHECK,
        "check_level": Level.ERROR.value,
        "check_success": False,
        "constraint_name": USABLE_CHECK,
        "constraint_success": False,
        "constraint_message": message,
    }
