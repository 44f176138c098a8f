from pathlib import Path
from types import SimpleNamespace

import pytest

from cropledger.storage import scratch
from cropledger.storage import store as store_module
from cropledger.storage.store import TableStore, publish
from tests.support.compare import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


def test_multi_table_transaction_is_atomic(spark, store, pairs):
    with store.transaction() as txn:
        txn.replace_all({"a": pairs(("x", 1)), "b": pairs(("x", 1))})
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.replace("a", pairs(("x", 2)))
        raise RuntimeError("stopped before the second table")

    reopened = TableStore(spark, store.path)
    assert_same_rows(reopened.read("a"), [("x", 1)])
    (uncommitted_dir,) = reopened.unused_folders()
    assert "/a/version=00000002" in uncommitted_dir


def test_reader_keeps_snapshot_when_table_is_replaced(store, pairs):
    snapshot_df = publish(pairs(("x", 1)), "a", store.path)
    publish(pairs(("x", 2)), "a", store.path)
    assert_same_rows(snapshot_df, [("x", 1)])
    assert_same_rows(TableStore(store.spark, store.path).read("a"), [("x", 2)])


def test_stale_writer_cannot_overwrite_commit(spark, store, pairs):
    publish(pairs(("x", 1)), "a", store.path)
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("b", pairs(("x", 2)))
    assert TableStore(spark, store.path).tables == ["a"]


@pytest.mark.parametrize(("max_patches", "folders"), [(2, 2), (64, 4)])
def test_upsert_results_match_with_and_without_compaction(
    store, pairs, monkeypatch, max_patches, folders
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", max_patches)
    for rows in (
        [("x", 1), ("y", 1), (None, 1)],
        [("x", 2)],
        [(None, 3), ("z", 3)],
        [("x", 4)],
    ):
        with store.transaction() as txn:
            txn.upsert("a", pairs(*rows), ["key"])
    assert_same_rows(store.read("a"), [("x", 4), ("y", 1), ("z", 3), (None, 3)])
    assert len(store.folders("a")) == folders


def test_replace_groups_deletes_groups_without_new_rows(store, pairs):
    with store.transaction() as txn:
        txn.append("a", pairs(("x", 1), ("x", 1), ("y", 1), ("z", 1)))
    with store.transaction() as txn:
        txn.replace_groups(
            "a", pairs(("x", 2)), pairs(("x", 0), ("y", 0)).select("key")
        )
    assert_same_rows(store.read("a"), [("x", 2), ("z", 1)])
    assert store.unused_folders() == []


def test_append_rejects_schema_mismatch(spark, store, pairs):
    with store.transaction() as txn:
        txn.append("a", pairs(("x", 1)))
    with pytest.raises(ValueError, match="differ"), store.transaction() as txn:
        txn.append("a", pairs(("x", 2)).drop("value"))
    assert_same_rows(TableStore(spark, store.path).read("a"), [("x", 1)])


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    (path,) = scratch.materialize(pairs(("x", 1))).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR) in path


def _session_without_checkpoint_folder(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_temp_dir_fallback_requires_local_mode():
    scratch_dir = scratch.scratch_folder(
        _session_without_checkpoint_folder("local[2]"), "a"
    )
    assert Path(scratch_dir.removeprefix("file:")).parent.is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
            scratch.scratch_folder(_session_without_checkpoint_folder(master), "a")
