"""Pre-filter a large table to drop rows that cannot match, before a join shuffles them.

Each filter keeps every matching row. Those for arranged tables are pushed down to the scan, so
most non-matching rows are never read, and they leave any other table unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.text import normalized_prefix_range, starts_with
from chipledger.sources.arrangement import id_range, is_arranged

# With more values than this, most row groups would have a match or a false positive.
MAX_IN_LIST_VALUES = 1000
_BLOOM_FILTER_WORDS = 1 << 21


def prune_by_id_ranges(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep the id ranges that cover the single-column `ids`, if range-partitioned by `column`.

    Only the ranges are broadcast, a few thousand at most, and Spark uses them to prune partitions.
    """
    if not (is_arranged(df) and (partition_col := f"{column}_range") in df.columns):
        return df
    # Dynamic partition pruning needs a comparison on this side, so use one in place of IS NOT NULL.
    non_null_ids = ids.toDF(column).where(F.col(column) >= -(2**63))
    ranges = non_null_ids.select(id_range(column).alias(partition_col)).distinct()
    return df.join(F.broadcast(ranges), partition_col, "left_semi").select(df.columns)


def prune_by_values(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Filter to the values in the single-column `wanted`, or use `prune_by_id_ranges` if too many.

    A short list becomes an IN filter that is pushed down to Parquet's statistics and Bloom filters.
    """
    if not is_arranged(df):
        return df
    keys = wanted.toDF(column).dropna()
    if (partition_col := f"{column}_range") in df.columns:
        keys = keys.withColumn(partition_col, id_range(column))
    key_rows = keys.take(MAX_IN_LIST_VALUES + 1)
    if len(key_rows) > MAX_IN_LIST_VALUES:
        return prune_by_id_ranges(df, column, wanted)
    for key in keys.columns:
        df = df.where(F.col(key).isin({row[key] for row in key_rows}))
    return df


def has_prefix(df: DataFrame, column: str, prefix: str) -> Column:
    """Build a `starts_with` predicate, plus a range filter on the normalized column if stored."""
    if is_arranged(df) and f"plain_{column}" in df.columns:
        return normalized_prefix_range(f"plain_{column}", prefix) & starts_with(
            column, prefix
        )
    return starts_with(column, prefix)


def possibly_among(
    rows: DataFrame, wanted: DataFrame, column: str, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows whose `column` value appears in `wanted`, plus some false positives.

    Uses a blocked Bloom filter: each value sets three bits in one of at most `words` 64-bit words.
    Only the filter is broadcast, 32 MB by default, and `rows` is not shuffled. More values cause
    more false positives, but no false negatives. The column type must match on both sides.
    """
    bloom_filter, might_contain = _build_bloom_filter(wanted, column, words)
    return rows.join(bloom_filter, might_contain).drop(
        bloom_filter["_word"], bloom_filter["_bits"]
    )


def surely_not_among(
    rows: DataFrame, wanted: DataFrame, column: str, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows that `possibly_among` filters out."""
    return rows.join(*_build_bloom_filter(wanted, column, words), "left_anti")


def flagged_if_among(
    rows: DataFrame,
    wanted: DataFrame,
    column: str,
    flag: str,
    words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a `flag` column that is true for the rows that `possibly_among` keeps."""
    bloom_filter, might_contain = _build_bloom_filter(wanted, column, words)
    flagged = rows.join(bloom_filter, might_contain, "left").withColumn(
        flag, F.isnotnull(bloom_filter["_word"])
    )
    return flagged.drop(bloom_filter["_word"], bloom_filter["_bits"])


def _build_bloom_filter(
    wanted: DataFrame, column: str, words: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter and the join condition that tests membership."""
    hash_sql = f"xxhash64(`{column}`)"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {words:d})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bit_mask.bitwiseAND(bloom_filter["_bits"]) == bit_mask
    )
    return F.broadcast(bloom_filter), might_contain
