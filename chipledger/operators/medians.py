"""Exact medians of integer columns whose cardinality is too high for Spark's `median`.

The built-in keeps a count of every distinct value of a group in one task. That works for values in
days, but not in microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.ordering import SortedGroups


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's `count` of non-null values and their `median` as an exact decimal.

    The one or two middle values are those with at most half of the group on either side.
    """
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("here"))
    )
    return (
        SortedGroups.of(counts, keys, [column])
        .with_sum_before("below", F.col("here"))
        .with_sum_after("above", F.col("here"))
        .rows()
        .withColumn("count", F.expr("below + here + above"))
        .where("2 * greatest(below, above) <= count")
        .groupBy(*keys, "count")
        .agg(F.avg(F.col(column).cast("decimal(20,0)")).alias("median"))
    )
