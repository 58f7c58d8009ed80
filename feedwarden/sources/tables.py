"""Parquet tables that stay readable when a job fails mid-write.

Each table supports one writer at a time. Rows are written to a hidden staging folder and
published only after the write completes.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.functions.columns import column
from feedwarden.sources.formats import read_files, write_and_reread, write_files
from feedwarden.sources.storage import Storage
from feedwarden.workspace import create_local_dataframe, new_work_folder

_VISIBLE_FILE_GLOB = "[^_.]*"


class StoredTable:
    """A plain folder of Parquet files that supports append and overwrite.

    An overwrite is staged in ``.<name>.versions/<n>/new`` next to the folder. The folder is then
    renamed to ``<n>/old``, which is the commit point, and ``new`` is moved into place. If the job
    fails between the renames, the next access completes the swap. Readers therefore see either
    the old table or the new one, provided the storage supports atomic folder renames.

    Previous versions are retained as `backups`, unless this process wrote them in full.
    """

    # The files written by this process's most recent overwrite of each table.
    _own_files: ClassVar[dict[str, list[str]]] = {}

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._storage = Storage(spark)
        parent, _, name = self._storage.qualified(folder).rpartition("/")
        self._versions = f"{parent}/.{name}.versions"

    def exists(self) -> bool:
        """Return whether any write has been committed, ignoring files from incomplete writes."""
        self._finish_swap()
        return any(
            self._storage.find(self.folder, _VISIBLE_FILE_GLOB)
        ) or self._storage.is_file(self.folder)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, valid until the table is overwritten.

        With a declared schema, a missing table reads as empty. An existing table that is
        unreadable or lacks a declared column raises an error.
        """
        if not self.exists() and self.schema is not None:
            return create_local_dataframe(self.spark, [], self.schema)
        df = read_files(self.spark, "parquet", self.folder, ignoreCorruptFiles=False)
        return df if self.schema is None else df.selectExpr(*self.schema.names)

    def stage(self, df: DataFrame) -> str:
        """Write rows to a hidden staging folder and return its path for `commit`.

        Spark's append mode is unsafe here: the next job would publish the output of a killed
        job's completed tasks.
        """
        self._finish_swap()
        staging_folder = self._storage.claim_below(self.folder, "_staged")
        with self._storage.discarded_on_error(staging_folder):
            write_files(df, "parquet", staging_folder)
        return staging_folder

    def commit(self, staging_folders: Iterable[str]) -> None:
        """Move staged files into the table, one complete file at a time."""
        for staging_folder in staging_folders:
            for path in self._storage.find(staging_folder, _VISIBLE_FILE_GLOB):
                self._storage.move(path, f"{self.folder}/{path.rpartition('/')[2]}")
            self._storage.discard(staging_folder)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self.commit([self.stage(df)])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._finish_swap()
        version_numbers = (
            int(path.rpartition("/")[2])
            for path in self._storage.find(self._versions, "*")
        )
        version_folder = self._storage.claim(
            f"{self._versions}/{max(version_numbers, default=0) + 1:012d}"
        )
        with self._storage.discarded_on_error(version_folder):
            write_files(df, "parquet", f"{version_folder}/new")

        is_new = not self._storage.exists(self.folder)
        skip_backup = is_new or self._files() == self._own_files.get(self._versions)
        if not is_new:
            self._storage.move(self.folder, f"{version_folder}/old")
        self._move_in(version_folder)
        self._own_files[self._versions] = self._files()
        if skip_backup:
            self._storage.discard(version_folder)

    def backups(self) -> list[str]:
        """Return the folders of previous versions, oldest first. The current table doesn't need them."""
        return list(self._storage.find(self._versions, "*/old"))

    def _files(self) -> list[str]:
        return list(self._storage.find(self.folder, "*"))

    def _finish_swap(self) -> None:
        if not self._storage.exists(self.folder) and (backups := self.backups()):
            version_folder = backups[-1].removesuffix("/old")
            if self._storage.exists(f"{version_folder}/new"):
                self._move_in(version_folder)

    def _move_in(self, version_folder: str) -> None:
        try:
            self._storage.move(f"{version_folder}/new", self.folder)
        except (OSError, Py4JJavaError):
            # A concurrent reader that found the folder missing may have already completed the swap.
            if self._storage.exists(f"{version_folder}/new"):
                raise


class CommitLog:
    """An append-only dataset of numbered commits, each published atomically and at most once.

    A commit is the partition folder ``<label>=<n>``, so any Parquet reader can read the dataset.
    The storage must support atomic folder renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        label: str,
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.label = label
        self.schema = schema
        self._storage = Storage(spark)

    def _commit_folder(self, commit_number: int) -> str:
        return f"{self.folder}/{self.label}={commit_number}"

    def has(self, commit_number: int) -> bool:
        """Return whether the given commit has completed."""
        return self._storage.exists(self._commit_folder(commit_number))

    def numbers(self) -> list[int]:
        """Return the numbers of all completed commits."""
        commit_folders = self._storage.find(self.folder, f"{self.label}=*")
        return [int(path.rpartition("=")[2]) for path in commit_folders]

    def last_number(self) -> int | None:
        """Return the highest completed commit number, or None if there are no commits."""
        return max(self.numbers(), default=None)

    def commit(
        self,
        commit_number: int,
        df: DataFrame,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically commit rows together with any attached tables."""
        staging_folder = self._storage.claim_below(self.folder, "_staged")
        with self._storage.discarded_on_error(staging_folder):
            write_files(df, "parquet", staging_folder)
            for name, attachment in (attachments or {}).items():
                write_files(attachment, "parquet", f"{staging_folder}/_attached/{name}")
        self._storage.move(staging_folder, self._commit_folder(commit_number))

    def read(self) -> DataFrame:
        """Read all commits, with the commit number in the partition column named by `label`.

        With a declared schema, a log with no commits reads as empty.
        """
        if self.schema is not None and self.last_number() is None:
            return create_local_dataframe(self.spark, [], self.schema).withColumn(
                self.label, F.lit(0)
            )
        return read_files(self.spark, "parquet", self.folder, self.schema)

    def read_attached(self, name: str) -> DataFrame:
        """Read the named attached table across all commits."""
        folders = self._storage.find(self.folder, f"{self.label}=*/_attached/{name}")
        return read_files(self.spark, "parquet", list(folders))


class KeyedTable(StoredTable):
    """A `StoredTable` that supports upserts. Key matching is null-safe."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df` by key, rewriting the whole table. The operation is idempotent."""
        if not self.exists():
            self.replace(updates_df)
            return
        # Materialize the updates: they are used twice, and a micro-batch must be computed only once.
        temp_folder = self._storage.claim(new_work_folder(self.spark, "changes"))
        updates_df = write_and_reread(updates_df, temp_folder)
        join_key = F.struct(*map(column, self.keys))
        updated_keys_df = updates_df.select(join_key.alias("_changed"))
        unchanged_df = self.read().join(
            updated_keys_df, join_key == F.col("_changed"), "left_anti"
        )
        self.replace(unchanged_df.unionByName(updates_df))
        self._storage.discard(temp_folder)
