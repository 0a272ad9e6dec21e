"""Reduce task sizes below Spark's defaults for steps that hold a whole partition in memory.

Spark sizes tasks by compressed bytes, but narrow rows take about ten times that space in a sort
or a hash table. A session already configured for smaller tasks keeps its own settings.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BYTES_PER_TASK = 16 << 20


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Limit file splits to `BYTES_PER_TASK` within this context."""
    with _bounded_conf(spark, "spark.sql.files.maxPartitionBytes", min, BYTES_PER_TASK):
        yield


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Cap file splits and AQE coalescing at `BYTES_PER_TASK`; shuffle to at least `partitions`."""
    with (
        small_scans(spark),
        _bounded_conf(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            min,
            BYTES_PER_TASK,
        ),
        _bounded_conf(spark, "spark.sql.shuffle.partitions", max, partitions),
    ):
        yield


@contextmanager
def _bounded_conf(
    spark: SparkSession, setting: str, choose: Callable[[int, int], int], bound: int
) -> Iterator[None]:
    """Temporarily clamp a Spark setting to `bound`. Only a thread that changed it restores it."""
    original_value = spark.conf.get(setting)
    digits, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", original_value.strip().lower()
    ).groups()
    current = int(digits) << 10 * ["", *"kmgtp"].index(unit)
    if choose(current, bound) == current:
        yield
        return
    spark.conf.set(setting, str(bound))
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)
