"""Per-group counts, aggregates and rankings that never shuffle a whole group to one task."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.functions.text import plain

# Each group tracks its salts in a few bigint bitmasks, which can be aggregated without a sort.
_SALTS_PER_MASK, _MOST_MASKS = 64, 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's key as a leading `label_col` column."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def row_counts(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame with its key in `label_col` and its `row_count` (possibly 0)."""
    row_count = F.count("*").alias("row_count")
    return union_with_labels(
        {key: df.agg(row_count) for key, df in dfs.items()}, label_col
    )


def sum_by_text(
    df: DataFrame, text_cols: Sequence[str], value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum `value_col` by `keys` and `plain_<column>`, keeping the minimum of each of `text_cols`.

    Intended for low-cardinality text, such as sites and species: rows are first aggregated by raw
    value, and only those partial sums are normalized and merged.
    """
    total = F.sum(value_col).alias(value_col)
    return (
        df.groupBy(*keys, *text_cols)
        .agg(total)
        .groupBy(
            *keys, *(plain(column).alias(f"plain_{column}") for column in text_cols)
        )
        .agg(*(F.min(column).alias(column) for column in text_cols), total)
    )


def count_by_text(
    df: DataFrame, text_cols: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows into `output_col`, grouping as `sum_by_text` does."""
    return sum_by_text(df.withColumn(output_col, F.lit(1)), text_cols, output_col, keys)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add each group's `aggregates` to its rows, as a window partitioned by `keys` would.

    A window sends a whole group to one task. This instead pre-aggregates and joins back on a salt
    derived from `spread_by`, columns that vary within a group. Aggregates are replicated only to
    the salts a group uses, so small groups cost nothing extra. There are about as many salts as
    shuffle partitions, from 64 to 4,096, and adaptive execution can split further.

    `refine` may extend or filter the one-row-per-group DataFrame before the join. Rows in groups
    that it filters out are dropped, as are rows with a null key.
    """
    return _salted_join(df, keys, aggregates, spread_by, refine, "inner")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` table with few rows per key, salting hot keys across many tasks.

    `how` is inner, left, left_semi or left_anti. As in `with_group_aggregates`, each `lookup` row
    is replicated only to the salts that `spread_by` produces for its join key.
    """
    return _salted_join(
        df, keys, {}, spread_by, lambda groups: groups.join(lookup, [*keys]), how
    )


def _salted_join(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_masks = min(math.ceil(num_partitions / _SALTS_PER_MASK), _MOST_MASKS)
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(num_masks * _SALTS_PER_MASK)).cast(
        "int"
    )
    salted = df.withColumn("_salt", salt)
    bit = f"shiftleft(1L, _salt % {_SALTS_PER_MASK})"
    masks = (
        f"bit_or(if(_salt DIV {_SALTS_PER_MASK} = {i}, {bit}, 0))"
        for i in range(num_masks)
    )
    groups = salted.groupBy(*keys).agg(
        F.array(*map(F.expr, masks)).alias("_masks"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated = (
        refine(groups)
        .select("*", F.posexplode("_masks").alias("_mask_no", "_mask"))
        .where("_mask != 0")
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_SALTS_PER_MASK - 1))))
        .where(F.bit_get("_mask", "_bit") == 1)
        .withColumn("_salt", F.col("_mask_no") * _SALTS_PER_MASK + F.col("_bit"))
        .drop("_masks", "_mask_no", "_mask", "_bit")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the group limit in each task before the shuffle, so group
    size doesn't matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
