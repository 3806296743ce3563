"""Tests for scratch storage, atomic directory publishing and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kithlens.session import settings
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import (
    RollingState,
    keeps_only_result,
    materialize,
    get_scratch_root,
    scratch_scope,
)
from kithlens.storage.tables import CommitLog, KeyedTable
from tests.networks import write_text
from tests.support import to_multiset, collect_multiset


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    unrelated_file = Path(write_text(tmp_path / "foreign.txt", ["not ours"]))

    @keeps_only_result
    def job(df):
        state = RollingState()
        for _ in range(3):
            df = state.advance(df.selectExpr("id + 1 AS id"))
            assert len(list(tmp_path.iterdir())) == 2
        return materialize(df)

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            assert collect_multiset(job(spark.range(2))) == to_multiset([(3,), (4,)])
            assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_output_is_published_atomically(spark, tmp_path):
    target = tmp_path / "new" / "out"
    with publishing(spark, str(target)) as staging_path:
        spark.range(3).write.parquet(staging_path)
        assert not target.exists()
    assert (target / "_SUCCESS").exists()
    assert list(target.parent.iterdir()) == [target]


def test_incomplete_commit_is_ignored_then_quarantined(spark, tmp_path):
    table = CommitLog(spark, str(tmp_path))
    write_text(tmp_path / "commit=0" / "part-0.parquet", ["cut short"])
    assert table.scan("id bigint").isEmpty()
    with table.commit() as staging_path:
        spark.range(1).write.parquet(staging_path)
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == to_multiset([(0, 0)])
    assert len(list(tmp_path.glob(".unfinished-*/part-0.parquet"))) == 1


def test_keyed_table_merge_matches_dict_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_COPY_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value string", ["key"])
    change_batches = [
        [(1, "a", False), (None, "n", False), (9, "never there", True)],
        [(1, None, False), (2, "b", False)],
        [(2, "b", True)],
        [(3, "c", False), (None, "m", False)],
        [(2, "back", False), (1, None, True)],
    ]
    expected = {}
    for changes in change_batches:
        table.merge(
            spark.createDataFrame(changes, "key int, value string, removed boolean")
        )
        for key, value, removed in changes:
            expected[key] = value
            if removed:
                del expected[key]
        assert collect_multiset(table.read()) == to_multiset(expected.items())
    assert all(
        "commit=3" in path or "commit=4" in path for path in table.read().inputFiles()
    )
    assert collect_multiset(
        table.read(matching=spark.createDataFrame([(1,), (2,)], "key int"))
    ) == to_multiset([(2, "back")])
