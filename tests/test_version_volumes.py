"""Tests that writing, editing and diffing snapshots shuffles only changed rows, not full tables."""

from pyspark.sql import functions as F

from chipledger.operators.differences import diff_snapshots
from chipledger.schema import CHIPS
from chipledger.sources.edits import build_table_edit
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.task_sizes import BYTES_PER_TASK, small_scans
from tests.rows import chip
from tests.support import assert_same_rows, count_shuffled_rows, stored
from tests.volumes import MANY_CHIPS, ROWS, max_shuffle_read_rows, update_sample_rows


def test_copy_and_edit_avoid_full_table_shuffle(
    spark, data_of, target, as_on_a_cluster
):
    chips = [*MANY_CHIPS, chip(2**40 + 2, site=None, notes=None)]

    def copy_and_edit():
        snapshot = Snapshot.open(spark, target).start_from(data_of(chips=chips), CHIPS)
        updates_df = (
            snapshot.read_keyed(CHIPS)
            .where("id % 25 = 0")
            .withColumn("site", F.lit("B"))
        )
        snapshot.commit({CHIPS: build_table_edit(snapshot, CHIPS, updates_df).rewrite})

    assert max_shuffle_read_rows(spark, copy_and_edit) < ROWS / 4
    assert_same_rows(stored(spark, target, CHIPS), update_sample_rows(chips, site="B"))


def test_diff_shuffles_only_changed_rows_when_every_block_changes(
    spark, as_on_a_cluster
):
    before_df = spark.range(ROWS).selectExpr("id", "string(id) AS text")
    diff_df = diff_snapshots(
        before_df, before_df.selectExpr("id", "if(id % 25 = 0, 'new', text) AS text")
    )
    assert diff_df.count() == ROWS / 25
    assert count_shuffled_rows(diff_df, "old") < ROWS / 4


def test_diff_detects_changes_despite_fingerprint_collision(spark):
    before_df = spark.range(300_000).selectExpr("id", "'old' AS text")
    fingerprint_sql = "(xxhash64(id, '{}', false, false) & 65535)"
    is_collision = F.expr(
        f"{fingerprint_sql.format('old')} = {fingerprint_sql.format('new')}"
    )
    after_df = before_df.withColumn(
        "text", F.when(is_collision, "new").otherwise("old")
    )
    assert (
        diff_snapshots(before_df, after_df).count()
        == before_df.where(is_collision).count()
        > 0
    )


def test_small_scans_caps_and_restores_max_partition_bytes(spark, with_settings):
    config_key = "spark.sql.files.maxPartitionBytes"
    for original, expected in (("1m", "1m"), ("1GB", str(BYTES_PER_TASK))):
        with with_settings({config_key: original}):
            with small_scans(spark):
                assert spark.conf.get(config_key) == expected
            assert spark.conf.get(config_key) == original
