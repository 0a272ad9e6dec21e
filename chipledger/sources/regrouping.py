"""Cluster stored rows by output partition while shuffling as few as possible.

Rows that were written or ingested together usually map to the same output partition. A *split*
is the set of rows in one file segment that share an output partition. A split large enough for
its own output file stays in the task that reads it. All other rows are shuffled, which for an
unordered table may mean a full shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.screening import possibly_among, surely_not_among
from chipledger.sources.arrangement import rebalance_by_folder
from chipledger.sources.tables import SEGMENT_COLUMN

MIN_SPLIT_SIZE = 1 << 13


def repartition_for_rewrite(
    stored_df: DataFrame, partition_key: Column, new_df: DataFrame | None = None
) -> DataFrame:
    """Cluster rows from `Table.read_in_stretches` and any `new_df` into few tasks per partition."""
    df = stored_df.withColumn(SEGMENT_COLUMN, F.xxhash64(SEGMENT_COLUMN, partition_key))
    large_splits_df = (
        df.groupBy(SEGMENT_COLUMN).count().where(F.col("count") >= MIN_SPLIT_SIZE)
    )
    clustered_df = possibly_among(df, large_splits_df, SEGMENT_COLUMN).drop(
        SEGMENT_COLUMN
    )
    unclustered_df = surely_not_among(df, large_splits_df, SEGMENT_COLUMN).drop(
        SEGMENT_COLUMN
    )
    return clustered_df.union(
        rebalance_by_folder(
            unclustered_df if new_df is None else unclustered_df.unionByName(new_df),
            partition_key,
        )
    )
