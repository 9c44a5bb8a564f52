"""Tests that warehouse transactions are atomic and write only the changed data."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import create_df, collect_sorted_tuples
from tillhouse.plans.upkeep import compact_table, find_unused_folders
from tillhouse.sources.warehouse import ConcurrentWriteError, Warehouse

SCHEMA = "id bigint, name string"


@pytest.fixture
def names(spark, warehouse):
    """Return a warehouse whose `names` table has five rows in two batches."""
    with warehouse.change() as txn:
        txn.create("names", SCHEMA)
        txn.append(
            "names", spark.range(4, numPartitions=2).selectExpr("'old' AS name", "id")
        )
        txn.append("names", create_df(spark, SCHEMA, [(4, "old")]))
    return warehouse


def test_aborted_transaction_is_rolled_back(spark, names):
    with pytest.raises(InterruptedError), names.change() as txn:
        txn.replace("names", create_df(spark, SCHEMA, [(9, "new")]))
        txn.create("others", SCHEMA)
        assert collect_sorted_tuples(txn.read("names")) == [(9, "new")]
        raise InterruptedError
    snapshot = Warehouse(spark, names.root).snapshot()
    assert snapshot.read("names").count() == 5 and not snapshot.has("others")


def test_aborted_append_is_not_visible_after_later_commit(spark, names):
    with pytest.raises(InterruptedError), names.change() as txn:
        txn.append("names", create_df(spark, SCHEMA, [(8, "lost")]))
        raise InterruptedError
    with names.change() as txn:
        txn.append("names", create_df(spark, SCHEMA, [(9, "new")]))
    assert collect_sorted_tuples(names.read("names"))[4:] == [(4, "old"), (9, "new")]
    assert [folder.split("/")[-1] for folder in find_unused_folders(names)] == [
        "batch=3"
    ]


def test_first_commit_wins_on_write_conflict(spark, names):
    with pytest.raises(ConcurrentWriteError), names.change() as slow_txn:
        slow_txn.replace("names", create_df(spark, SCHEMA, [(1, "slow")]))
        with Warehouse(spark, names.root).change() as fast_txn:
            fast_txn.replace("names", create_df(spark, SCHEMA, [(1, "fast")]))
    assert collect_sorted_tuples(names.read("names")) == [(1, "fast")]


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, names):
    with names.change() as slow_txn:
        slow_txn.append("names", create_df(spark, SCHEMA, [(5, "slow")]))
        Warehouse(spark, names.root).ensure_tables({"others": SCHEMA})
    assert names.read("names").count() == 6 and names.snapshot().has("others")


def test_concurrent_delete_and_compaction_conflict(spark, names):
    operations = [
        lambda txn: txn.remove("names", spark.range(1)),
        lambda txn: compact_table(txn, "names"),
    ]
    for first_op, second_op in (operations, operations[::-1]):
        with pytest.raises(
            ConcurrentWriteError, match="names"
        ), names.change() as slow_txn:
            first_op(slow_txn)
            with names.change() as fast_txn:
                second_op(fast_txn)


def test_upserts_and_deletes_reuse_existing_files_until_compaction(spark, names):
    original_df = names.read("names")
    with names.change() as txn:
        txn.upsert("names", create_df(spark, SCHEMA, [(0, "new"), (9, "new")]), ["id"])
    with names.change() as txn:
        txn.remove("names", create_df(spark, "id bigint", [(3,), (4,)]))
    expected = [(0, "new"), (1, "old"), (2, "old"), (9, "new")]
    assert collect_sorted_tuples(names.read("names")) == expected
    assert set(original_df.inputFiles()) < set(names.read("names").inputFiles())
    assert find_unused_folders(names) == []

    with names.change() as txn:
        compact_table(txn, "names")
    assert collect_sorted_tuples(
        names.read("names")
    ) == expected and not names.snapshot().removals("names")
    assert len(find_unused_folders(names)) == 2
    assert collect_sorted_tuples(original_df) == [
        (row_id, "old") for row_id in range(5)
    ]


def test_pointer_file_size_does_not_grow_with_appends(spark, names, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: None)
    empty_df = create_df(spark, SCHEMA, [])
    with names.change() as txn:
        for _ in range(500):
            txn.append("names", empty_df)
    *_, old_pointer, new_pointer = sorted(
        Path(names.root.removeprefix("file:")).glob("_pointers/*.json")
    )
    assert new_pointer.stat().st_size < old_pointer.stat().st_size + 10


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table nothing"):
        warehouse.read("nothing")
