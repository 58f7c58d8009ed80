"""Stored table recovery from write failures, and working directory rules."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feedwarden import write_files
from feedwarden.plans.ledger import compact_ledger, open_ledger
from feedwarden.plans.users import upsert_deliveries
from feedwarden.sources.formats import read_table
from feedwarden.sources.storage import Storage
from feedwarden.sources.tables import CommitLog, KeyedTable, StoredTable
from feedwarden.workspace import materialize, get_shared_folder
from tests.helpers import collect_sorted, collect_rows, table


@pytest.fixture
def doomed(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    return spark.range(0, 16, 1, 16).selectExpr(
        "if(id = 15, raise_error('stopped'), id) AS id"
    )


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_preserves_existing_table(spark, tmp_path, doomed, write):
    table_dir = str(tmp_path / "t")
    write_files(spark.range(2), "parquet", table_dir)
    with pytest.raises(Exception, match="stopped"):
        getattr(StoredTable(spark, table_dir), write)(doomed)

    stored_table = StoredTable(spark, table_dir)
    assert collect_sorted(stored_table.read()) == [0, 1]
    stored_table.replace(stored_table.read().selectExpr("id + 1 AS id"))
    stored_table.append(spark.range(7, 8))
    assert collect_sorted(spark.read.parquet(table_dir)) == [1, 2, 7]


@pytest.mark.parametrize(("moves", "survivors"), [(0, [0, 1, 7]), (1, [5, 7])])
def test_interrupted_swap_leaves_table_consistent(
    spark, tmp_path, monkeypatch, moves, survivors
):
    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    table_dir = str(tmp_path / "t")
    original_move = Storage.move
    allowed_moves = iter(range(moves))
    write_files(spark.range(2), "parquet", table_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "move", move_or_interrupt)
        StoredTable(spark, table_dir).replace(spark.range(5, 6))
    StoredTable(spark, table_dir).append(spark.range(7, 8))
    assert collect_sorted(spark.read.parquet(table_dir)) == survivors


def test_single_file_ledger_is_not_treated_as_missing(spark, odd_tables):
    assert not open_ledger(spark, f"{odd_tables}/run_ledger.parquet").read().isEmpty()


def test_replace_deletes_only_versions_written_by_current_run(spark, tmp_path):
    table_dir = str(tmp_path / "t")
    write_files(spark.range(1), "parquet", table_dir)
    for row_count in (2, 3):
        StoredTable(spark, table_dir).replace(spark.range(row_count))
    write_files(spark.range(1), "parquet", table_dir, append=True)
    stored_table = StoredTable(spark, table_dir)
    stored_table.replace(spark.range(9))
    assert [
        spark.read.parquet(backup).count() for backup in stored_table.backups()
    ] == [1, 4]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 9


def test_preexisting_directory_cannot_be_claimed_or_discarded(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Storage(spark).claim(str(tmp_path))
    with pytest.raises(ValueError, match="not made by this run"):
        Storage(spark).discard(str(tmp_path))


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    expected = {}
    for changes in [
        {"a": 0, None: 0},
        {"a": 1, "b": 1},
        {"a": 1, "b": 1},
        {None: 2},
        {"b": 3},
    ]:
        keyed_table.upsert(table(spark, "k string, v int", *changes.items()))
        expected |= changes
        assert collect_sorted(spark.read.parquet(str(tmp_path))) == sorted(
            expected.items(), key=repr
        )


def test_commit_is_atomic(spark, tmp_path, doomed):
    log = CommitLog(spark, str(tmp_path / "log"), "n", spark.range(0).schema)
    assert collect_rows(log.read()) == []
    with pytest.raises(Exception, match="stopped"):
        log.commit(1, spark.range(5), {"notes": doomed})
    assert (log.has(1), log.last_number(), collect_rows(log.read())) == (
        False,
        None,
        [],
    )

    log.commit(1, spark.range(2), {"notes": spark.range(8, 9)})
    with pytest.raises(FileExistsError):
        log.commit(1, spark.range(2))
    assert (
        collect_sorted(log.read(), "id"),
        collect_rows(log.read_attached("notes")),
    ) == ([0, 1], [8])


def test_ledger_compaction_is_idempotent(spark, odd_tables, tmp_path):
    ledger_df = read_table(spark, odd_tables, "run_ledger")
    ledger_dir = str(tmp_path / "ledger")
    write_files(ledger_df, "parquet", ledger_dir)
    assert (
        sum(collect_rows(compact_ledger(spark, ledger_dir), "dropped + 1"))
        == ledger_df.count()
    )
    assert set(collect_rows(compact_ledger(spark, ledger_dir), "dropped")) == {0}
    compacted_df = spark.read.parquet(ledger_dir)
    assert compacted_df.schema == ledger_df.schema
    assert compacted_df.exceptAll(ledger_df).isEmpty()


def test_upsert_deliveries_is_idempotent(spark, odd_tables, tmp_path):
    deliveries_df = read_table(spark, odd_tables, "avro_users")
    users_dir = str(tmp_path / "users")
    write_files(read_table(spark, odd_tables, "stored_users"), "parquet", users_dir)
    first_df, second_df = (
        materialize(upsert_deliveries(users_dir, deliveries_df)) for _ in range(2)
    )
    assert set(collect_rows(first_df, "action")) == {"inserted", "kept", "updated"}
    assert set(collect_rows(second_df, "action")) == {"kept", "updated"}
    assert repr(collect_sorted(first_df.drop("action"))) == repr(
        collect_sorted(second_df.drop("action"))
    )
    assert repr(collect_sorted(spark.read.parquet(users_dir))) == repr(
        collect_sorted(first_df.drop("action"))
    )


def make_session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_working_directory_uses_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub(master, {}))


def test_local_mode_falls_back_to_temporary_directory():
    assert Path(get_shared_folder(make_session_stub("local[4]", {}))).is_dir()
