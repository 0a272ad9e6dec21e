"""Inequality ("less than") joins that generate only the matching pairs.

Spark would compare every pair within a join key. But `a < b` holds exactly when, at some bit
position, `a` has 0, `b` has 1 and all higher bits match. Exploding each row by bit position
therefore turns the condition into an equi-join, at the cost of a logarithmic number of copies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.grouping import with_group_aggregates
from chipledger.sources.scratch import stage


def dominated_pairs(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Return all (`low_id`, `high_id`) pairs within `keys` where low < high on every axis.

    `points` has an `id`, the flag `is_high` for its side of the join, and the bigint `axes`.
    """
    join_keys = list(keys)
    for axis in axes:
        points = _bucket_by_deciding_digit(stage(points), join_keys, axis)
        join_keys += [f"{axis}_digit", f"{axis}_prefix"]
    low = points.where(~F.col("is_high")).select(
        *join_keys, F.col("id").alias("low_id")
    )
    high = points.where(F.col("is_high")).select(
        *join_keys, F.col("id").alias("high_id")
    )
    return low.join(high, join_keys).select(*keys, "low_id", "high_id")


def _bucket_by_deciding_digit(
    points: DataFrame, join_keys: Sequence[str], axis: str
) -> DataFrame:
    """Drop points that cannot match on this axis, and explode the rest by bit and prefix."""
    is_high = F.col("is_high")
    bounds = {
        "lowest": F.min(F.when(~is_high, F.col(axis))),
        "highest": F.max(F.when(is_high, F.col(axis))),
    }
    offset = F.col(axis) - F.col("lowest")
    bit_positions = F.sequence(
        F.lit(0), F.length(F.bin(F.col("highest") - F.col("lowest"))) - 1
    )
    bit_position = F.col(f"{axis}_digit")
    return (
        with_group_aggregates(points, join_keys, bounds, spread_by=["id"])
        .where(F.col(axis).between(F.col("lowest"), F.col("highest")))
        .withColumn(f"{axis}_digit", F.explode(bit_positions))
        .where(F.bit_get(offset, bit_position) == is_high.cast("tinyint"))
        .withColumn(
            f"{axis}_prefix", F.call_function("shiftright", offset, bit_position + 1)
        )
        .drop(*bounds)
    )
