"""Tests that tasks stay balanced when a third of the rows share a key and broadcasts are disabled."""

from statistics import median
from uuid import uuid4

import pyarrow.dataset as ds
import pytest

from chipledger.plans.insights.spellings import owner_spelling_clusters
from chipledger.plans.loading.layouts import write_bucketed
from chipledger.plans.models.lock_risk import predict_lock_failures
from tests.rows import attempt, chip, pet
from tests.support import write_tables

ROWS, TASKS = 30_000, 16


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    def make_owner_name(id_: int) -> str:
        return f"Owner {id_ // 4} {id_ // 4}" if id_ % 3 else "Invented shelter"

    nine_days_in_seconds = 9 * 24 * 3600
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        pets=[
            *(
                pet(id_, owner=make_owner_name(id_), chip_id=id_ if id_ % 3 else None)
                for id_ in range(ROWS)
            ),
            pet(ROWS, owner="Invented shelters"),
        ],
        chips=list(map(chip, range(ROWS))),
        tag_attempts=[
            attempt(
                id_, id_ % 2 * nine_days_in_seconds, chip_id=id_ // 2 if id_ % 3 else 7
            )
            for id_ in range(ROWS)
        ],
    )


def shuffled_rows_per_task(spark, action) -> list[list[int]]:
    """Run an action and return the shuffle read row count of each task, grouped by stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_tasks = [
        store.taskList(stage_id, 0, 1000) for job in jobs for stage_id in job.stageIds
    ]
    return [
        [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
        for tasks in stage_tasks
    ]


@pytest.mark.parametrize("job", [owner_spelling_clusters, predict_lock_failures])
def test_shuffle_reads_are_balanced(
    spark, crowded_dir, as_on_a_cluster, with_settings, job
):
    def run_job():
        job(spark, crowded_dir).write.format("noop").mode("append").save()

    with with_settings({"spark.sql.shuffle.partitions": str(TASKS)}):
        large_stages = [
            counts
            for counts in shuffled_rows_per_task(spark, run_job)
            if sum(counts) > ROWS / 10
        ]
    assert large_stages
    assert all(
        len(counts) > 1 and max(counts) <= 3 * median(counts) for counts in large_stages
    )


def test_null_chip_ids_do_not_skew_buckets(spark, crowded_dir, target):
    write_bucketed(spark, crowded_dir, target, buckets=TASKS)
    bucket_sizes = [
        part.count_rows()
        for part in ds.dataset(f"{target}/pets_bucketed").get_fragments()
    ]
    assert len(bucket_sizes) == TASKS and max(bucket_sizes) <= 1.2 * median(
        bucket_sizes
    )
