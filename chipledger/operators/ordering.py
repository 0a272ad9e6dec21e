"""Scalable row numbering and window functions that avoid sorting in a single task.

A standard window sends a whole group, or without keys the whole table, to one task. Here the rows
are range-partitioned, so a large group spans several partitions. Each partition is processed
independently, and then adjusted with an aggregate of the preceding partitions.

Rows with equal sort keys stay in one partition, so the sort keys should be nearly unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chipledger.functions.literals import array_literal
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.task_sizes import small_tasks

ROWS_PER_TASK = 250_000
_BUCKETS_PER_TASK = 32

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"
_CARRY = "_carry"
_SIZE = "_size"
# monotonically_increasing_id stores the row offset within a partition in its lowest 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1

_Aggregate = Callable[[Column], Column]
_Direction = Callable[[str], Column]


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], size: int = 0
) -> DataFrame:
    """Assign each row a stable partition id (`_SLICE`) and 0-based offset within it (`_PLACE`).

    Range bounds are sampled and differ between evaluations, hence the checkpoint. Partitions are
    kept small; given the row count as `size`, they may outnumber the shuffle partitions.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    with small_tasks(rows.sparkSession, math.ceil(size / ROWS_PER_TASK)):
        if order:
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        return checkpoint_rows(
            rows.withColumns({_SLICE: F.spark_partition_id(), _PLACE: row_offset})
        )


def numbered(
    rows: DataFrame, name: str, order: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `after` + 1, by `order` or in unshuffled input order."""
    partitioned = _range_partition(rows, order)
    row_number = (
        _lookup_by_partition(_partition_offsets(partitioned))
        + F.col(_PLACE)
        + (after + 1)
    )
    return partitioned.select(*rows.columns, row_number.alias(name))


def with_row_number_and_dense_rank(
    rows: DataFrame,
    row_number_col: str,
    rank_col: str,
    key: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Sort by `key` and `order`, adding a row number and the dense rank of `key`, both from 1.

    Equal keys share a rank, and no rank is skipped. Keys may be arbitrarily skewed.
    """
    partitioned = _range_partition(
        rows.withColumn(_GROUP, key), [_GROUP, *order], rows.count()
    )
    last_partitions = partitioned.groupBy(_GROUP).agg(F.max(_SLICE).alias(_SLICE))
    local_rank = F.dense_rank().over(Window.partitionBy(_SLICE).orderBy(_GROUP))
    offsets = _partition_offsets(partitioned)
    return (
        partitioned.repartitionById(len(offsets), _SLICE)
        .select(
            (_lookup_by_partition(offsets) + F.col(_PLACE) + 1).alias(row_number_col),
            (
                _lookup_by_partition(_partition_offsets(last_partitions)) + local_rank
            ).alias(rank_col),
            *rows.columns,
        )
        .sortWithinPartitions(row_number_col)
    )


def _partition_offsets(df: DataFrame) -> list[int]:
    """Return the number of rows before each partition. Collects at most one count per partition."""
    sizes = dict(df.groupBy(_SLICE).count().collect())
    counts = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    return list(accumulate(counts, initial=0))


def _lookup_by_partition(values: list[int]) -> Column:
    return F.get(array_literal(values, "array<bigint>"), _SLICE)


def with_group_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate rows and number them from 1 by `order` within each group. Null keys are equal.

    Optimized for many small groups, which are shuffled once for a standard window. Only groups
    with over half a task's share of the rows are range-partitioned, and there are fewer than two
    of those per task. The task count keeps each share within `ROWS_PER_TASK`.
    """
    spark = rows.sparkSession
    group = F.struct(*keys)
    size = rows.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(math.ceil(size / ROWS_PER_TASK), shuffle_partitions)
    # Without an explicit partition count, Spark coalesces partitions, down to one per core.
    can_coalesce = size <= ROWS_PER_TASK * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )

    def number_with_window(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        repartitioned = (
            df.repartition(*keys) if can_coalesce else df.repartition(num_tasks, *keys)
        )
        return repartitioned.distinct().withColumn(name, row_number.cast("bigint"))

    skewed_keys = _find_skewed_keys(
        rows, keys, size / (2 * num_tasks), _BUCKETS_PER_TASK * num_tasks
    )
    if skewed_keys is None:
        return number_with_window(rows)
    skewed_groups = F.broadcast(skewed_keys.select(group.alias(_GROUP)))
    regular_rows, skewed_rows = (
        rows.join(skewed_groups, group == F.col(_GROUP), how)
        for how in ("anti", "semi")
    )
    numbered_groups = SortedGroups.of(skewed_rows.distinct(), keys, order).with_number(
        name
    )
    return number_with_window(regular_rows).unionByName(numbered_groups.rows())


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: float, buckets: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, or None if there are none.

    Rows are first counted per hash bucket, so that no task has to hold a count for each of its
    keys. Only the keys in oversized buckets are then counted individually.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    size = F.count("*").alias(_SIZE)
    exceeds_limit = F.col(_SIZE) > max_rows
    oversized_buckets = [
        bucket_id
        for bucket_id, _ in rows.groupBy(bucket)
        .agg(size)
        .where(exceeds_limit)
        .collect()
    ]
    if not oversized_buckets:
        return None
    skewed_keys = (
        rows.where(bucket.isin(oversized_buckets))
        .groupBy(*keys)
        .agg(size)
        .where(exceeds_limit)
        .toArrow()
    )
    return (
        rows.sparkSession.createDataFrame(skewed_keys) if skewed_keys.num_rows else None
    )


def get_max_id(df: DataFrame) -> int:
    """Return the largest `id` in a table, or 0 if it is empty."""
    max_row = df.select("id").orderBy(F.desc("id")).first()
    return max_row["id"] if max_row else 0


def with_new_ids(
    rows: DataFrame, existing: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Assign sequential ids by `order`, continuing from the largest `id` in `existing`."""
    return numbered(rows, "id", order, after=get_max_id(existing))


@dataclass(frozen=True)
class SortedGroups:
    """Window functions over groups of any size. Create with `of` and get the result with `rows`.

    `_crossing` holds the groups that may span a partition boundary. There is at most one per
    partition and each has one aggregate per partition that it spans, so both broadcasts are
    bounded by the number of partitions.
    """

    _rows: DataFrame
    _crossing: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        """Group by `keys`, treating nulls as equal, and sort each group by `order`."""
        # Without keys all rows form one group. A literal would leave the joins without a join key.
        group = F.struct(*keys) if keys else F.col(_SLICE) >= 0
        partitioned = _range_partition(rows, [*keys, *order]).withColumn(_GROUP, group)
        boundary_rows = partitioned.where((F.col(_SLICE) > 0) & (F.col(_PLACE) == 0))
        return cls(partitioned, boundary_rows.select(_GROUP))

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self._rows.drop(_GROUP, _SLICE, _PLACE)

    def where(self, condition: Column) -> SortedGroups:
        """Filter the rows; later steps see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def with_number(self, name: str) -> SortedGroups:
        """Add the 1-based row number within each group."""
        return self._with_sum(name, F.lit(1), F.asc, start=1)

    def with_sum_before(self, name: str, value: Column) -> SortedGroups:
        """Add the sum of `value` over the preceding rows of the group."""
        return self._with_sum(name, value, F.asc, start=0)

    def with_sum_after(self, name: str, value: Column) -> SortedGroups:
        """Add the sum of `value` over the following rows of the group."""
        return self._with_sum(name, value, F.desc, start=0)

    def with_previous(self, name: str, value: Column) -> SortedGroups:
        """Add the nearest non-null `value` among the preceding rows of the group."""
        return self._with_nearest(name, value, F.max, F.asc)

    def with_next(self, name: str, value: Column) -> SortedGroups:
        """Add the nearest non-null `value` among the following rows of the group."""
        return self._with_nearest(name, value, F.min, F.desc)

    def _with_sum(
        self, name: str, value: Column, direction: _Direction, start: int
    ) -> SortedGroups:
        def add(local: Column, carry: Column) -> Column:
            return F.zeroifnull(local) + F.zeroifnull(carry) + start

        return self._with_running(name, value, F.sum, direction, add)

    def _with_nearest(
        self, name: str, value: Column, aggregate: _Aggregate, direction: _Direction
    ) -> SortedGroups:
        def pick_nearest(local: Column, carry: Column) -> Column:
            return F.coalesce(local, carry)["value"]

        indexed_value = F.when(
            value.isNotNull(), F.struct(_SLICE, _PLACE, value.alias("value"))
        )
        return self._with_running(
            name, indexed_value, aggregate, direction, pick_nearest
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: _Aggregate,
        direction: _Direction,
        combine: Callable[[Column, Column], Column],
    ) -> SortedGroups:
        """Combine the running `aggregate` within a partition with that of preceding partitions."""

        def preceding_window(keys: list[str], order: str) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(direction(order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        carries = (
            self._rows.join(F.broadcast(self._crossing), _GROUP, "left_semi")
            .groupBy(_GROUP, _SLICE)
            .agg(aggregate(value).alias(_CARRY))
            .withColumn(
                _CARRY,
                aggregate(F.col(_CARRY)).over(preceding_window([_GROUP], _SLICE)),
            )
        )
        rows = (
            self._rows.withColumn(
                name, aggregate(value).over(preceding_window([_GROUP, _SLICE], _PLACE))
            )
            .join(F.broadcast(carries), [_GROUP, _SLICE], "left")
            .withColumn(name, combine(F.col(name), F.col(_CARRY)))
        )
        return replace(self, _rows=rows.drop(_CARRY))
