"""Tests that task size for sorting and numbering the register stays bounded as pet count grows."""

from collections import Counter

from pyspark.sql import functions as F

from chipledger.operators import ordering
from chipledger.plans.reports.listings import alphabetical_register
from tests.rows import pet


def test_task_count_scales_with_pet_count(spark, data_of, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 200, raising=False)
    pets = [pet(id_, owner=f"Owner {id_ // 3:04}") for id_ in range(6_000)]
    register_df = alphabetical_register(spark, data_of(pets=pets))
    rows = register_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 400
    actual = [(row.pet_id, row.line_no, row.owner_no) for row in rows]
    assert actual == [(id_, id_ + 1, id_ // 3 + 1) for id_ in range(6_000)]
