"""Tests for versioned outputs, batch tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import sorted_rows
from winnowry.sources.batch_table import (
    BatchTable,
    merge_latest_by_key,
    merge_sum_by_key,
)
from winnowry.sources.versions import VersionedDirectory
from winnowry.workspace import create_scratch_dir, scratch_scope, get_checkpoint_dir


def test_interrupted_publish_keeps_previous_version(spark, tmp_path):
    output = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.latest()
    output.publish_tables(numbers=spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.publish() as path:
        spark.range(2).write.parquet(f"{path}/numbers")
        raise KeyboardInterrupt
    assert output.read("numbers").count() == 1
    output.publish_tables(numbers=spark.range(3))
    assert output.read("numbers").count() == 3
    assert output.superseded() == [output.committed()[0]]


@pytest.mark.parametrize(
    "merge, expected",
    [
        (None, [(None, 1), (None, 4), ("a", 2), ("a", 3), ("b", 5)]),
        (merge_latest_by_key(["key"]), [(None, 4), ("a", 3), ("b", 5)]),
        (merge_sum_by_key(["key"]), [(None, 5), ("a", 5), ("b", 5)]),
    ],
)
def test_batches_apply_exactly_once_before_and_after_compaction(
    spark, tmp_path, merge, expected
):
    batches = [[(None, 1), ("a", 2)], [("a", 3)], [(None, 4), ("b", 5)]]
    table = BatchTable(spark, str(tmp_path), merge, compact_every=2)
    for batch_id in 0, 1, 1, 2, 0:
        table.apply(
            spark.createDataFrame(batches[batch_id], "key string, n long"), batch_id
        )
    assert sorted_rows(table.read()) == expected
    table.compact()
    assert sorted_rows(table.changes(), "key", "n") == expected
    active_files = " ".join(table.changes().inputFiles())
    assert len(table.superseded()) == 4
    assert not any(path in active_files for path in table.superseded())


def test_append_only_table_uses_tiered_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_every=2)
    for batch_id in range(7):
        table.apply(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted_rows(table.read()) == [(n,) for n in range(7)]
    # Seven batches compact into three directories holding four, two and one.
    assert len({Path(file).parent for file in table.changes().inputFiles()}) == 3


def test_scratch_dirs_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer = Path(create_scratch_dir(spark, "outer").removeprefix("file:"))
    with scratch_scope():
        inner = Path(create_scratch_dir(spark, "inner").removeprefix("file:"))
        assert inner.is_dir() and inner.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer.is_dir() and not inner.exists()


def test_local_session_falls_back_to_temporary_checkpoint_dir(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    stub_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [get_checkpoint_dir(stub_session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0].removeprefix("file:")).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
