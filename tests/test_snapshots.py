"""Tests for versioned registry snapshots and the shared scratch directory."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chipledger.schema import BIGINT
from chipledger.sources.manifests import ConcurrentCommitError
from chipledger.sources.scratch import get_scratch_folder, stage_and_measure
from chipledger.sources.snapshots import MAX_WRITES_BEFORE_COMPACTION, Snapshot
from chipledger.sources.tables import (
    SchemaMismatchError,
    Table,
    columns,
    define_append_only_table,
    read_tables,
)
from tests.support import rows_of

LEFT, RIGHT = (Table(name, columns(id=BIGINT)) for name in ("left", "right"))


def ids(df) -> list[int]:
    return sorted(row["id"] for row in rows_of(df))


def test_readers_have_snapshot_isolation(spark, target):
    first_snapshot = Snapshot.open(spark, target).commit({LEFT: spark.range(2)})
    first_snapshot.commit(append={LEFT: spark.range(5, 6)}).commit(
        replace={LEFT: spark.range(9, 10)}
    )
    assert ids(first_snapshot.read(LEFT)) == [0, 1]
    assert ids(Snapshot.open(spark, target, version=2).read(LEFT)) == [0, 1, 5]
    assert ids(Snapshot.open(spark, target).read(LEFT)) == [9]


def test_open_defaults_to_latest_version(spark, target):
    snapshot = Snapshot.open(spark, target)
    for version in range(1, 19):
        snapshot = snapshot.commit(progress={"step": version})
        assert Snapshot.open(spark, target).progress == {"step": version}


def test_append_only_table_compaction_preserves_versions(spark, target):
    notes_table = define_append_only_table("notes", LEFT.schema)
    num_runs = MAX_WRITES_BEFORE_COMPACTION + 2
    snapshot = Snapshot.open(spark, target)
    for run in range(num_runs):
        df = spark.range(run // 2, run // 2 + 1, numPartitions=1)
        snapshot = snapshot.commit(append={notes_table: df, LEFT: df})
    assert [len(snapshot.folders_of(table)) for table in (notes_table, LEFT)] == [
        2,
        num_runs,
    ]
    assert ids(snapshot.read(notes_table)) == [run // 2 for run in range(num_runs)]
    assert ids(Snapshot.open(spark, target, version=3).read(notes_table)) == [0, 0, 1]


def test_failed_commit_leaves_all_tables_unchanged(spark, target):
    snapshot = Snapshot.open(spark, target).commit(
        {LEFT: spark.range(2), RIGHT: spark.range(2)}
    )
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('broken row'), id) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        snapshot.commit({LEFT: spark.range(7, 8), RIGHT: failing_df})
    reopened = Snapshot.open(spark, target)
    assert ids(reopened.read(LEFT)) == ids(reopened.read(RIGHT)) == [0, 1]


def test_concurrent_commit_is_rejected(spark, target):
    snapshot = Snapshot.open(spark, target)
    snapshot.commit({LEFT: spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        snapshot.commit({LEFT: spark.range(5)})
    assert ids(Snapshot.open(spark, target).read(LEFT)) == [0]


@pytest.mark.parametrize("column", ["cast(id AS int) AS id", "id AS key"])
def test_commit_rejects_schema_mismatch(spark, target, column):
    with pytest.raises(SchemaMismatchError, match="expected bigint"):
        Snapshot.open(spark, target).commit({LEFT: spark.range(1).selectExpr(column)})


def test_published_tables_reflect_later_commits(spark, target):
    snapshot = (
        Snapshot.open(spark, target).create(LEFT).publish(LEFT, namespace="following")
    )
    assert ids(spark.table("following.left")) == []
    snapshot.commit(append={LEFT: spark.range(2)}).commit(append={LEFT: spark.range(1)})
    assert ids(spark.table("following.left")) == [0, 0, 1]


def test_read_tables_supports_registry_directory(spark, target):
    Snapshot.open(spark, target).commit({LEFT: spark.range(2)}).commit(
        {LEFT: spark.range(3)}
    )
    spark.range(1).write.parquet(f"{target}/right.parquet")
    assert [ids(df) for df in read_tables(spark, target, LEFT, RIGHT)] == [
        [0, 1, 2],
        [0],
    ]


def test_copied_registry_is_independent_of_original(spark, target):
    Snapshot.open(spark, target).commit({LEFT: spark.range(2)}).publish(
        LEFT, namespace="original"
    )
    copy = Snapshot.open(spark, shutil.copytree(target, f"{target} copy"))
    copy = copy.commit(append={LEFT: spark.range(1)}).publish(LEFT, namespace="copied")
    assert all("registry copy/" in folder for folder in copy.folders_of(LEFT))
    assert ids(spark.table("copied.left")) == [0, 0, 1]
    assert ids(spark.table("original.left")) == [0, 1]


def test_publish_rejects_namespace_owned_by_another_registry(spark, target):
    namespace = (
        Snapshot.open(spark, target).create(LEFT).publish(LEFT).manifest.namespace
    )
    with pytest.raises(ValueError, match="belongs to"):
        Snapshot.open(spark, f"{target}-2").create(LEFT).publish(
            LEFT, namespace=namespace
        )


def test_staging_metrics_add_no_jobs_and_preserve_config(spark):
    def stage_and_count(size):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "measures")
        return stage_and_measure(spark.range(size), F.count("*"))[1]

    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(stage_and_count, range(12))) == list(range(12))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measures")) == 12
    assert spark.conf.get(config_key) == "false"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
