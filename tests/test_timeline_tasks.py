"""Tests that task size for numbering chip events stays bounded as the tables grow."""

from pyspark.sql import functions as F

from chipledger.operators import ordering
from chipledger.plans.changes.history import chip_event_timeline
from tests.rows import attempt, chip
from tests.support import assert_matches_sql


def test_task_count_scales_with_event_count(spark, data_of, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 200, raising=False)
    attempts = [attempt(id_, chip_id=id_ // 2) for id_ in range(4_000)]
    data_dir = data_of(chips=list(map(chip, range(2_000))), tag_attempts=attempts)
    timeline_df = chip_event_timeline(spark, data_dir)
    partition_sizes_df = timeline_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("seq") > 0)
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 400
    assert assert_matches_sql(timeline_df, chip_event_timeline, data_dir) == 6_000
