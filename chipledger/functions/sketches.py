"""Mergeable sketches for approximate counts without shuffling the raw values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers take 8 KB and give a standard error of about 0.8%.
_LOG_REGISTERS = 14
# A single task merges all partial sketches, so cap the number of tasks in a full table scan.
MAX_SKETCH_TASKS = 10_000


def fingerprint(column: str) -> Column:
    """Hash each non-null value, since sketches support few types and skip empty strings."""
    return F.expr(f"CASE WHEN `{column}` IS NOT NULL THEN xxhash64(`{column}`) END")


def distinct_sketch(fingerprint_column: str) -> Column:
    """Aggregate a column of fingerprints into a HyperLogLog sketch."""
    return F.hll_sketch_agg(fingerprint_column, _LOG_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Return a sketch's estimated distinct count, or 0 if the sketch is empty or null."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))


def approx_most_frequent(value: Column, k: int, max_items_tracked: int) -> Column:
    """Aggregate into an array of up to `k` most frequent non-null values, as `(item, count)`.

    The error in each count is at most `4 / max_items_tracked` of the total row count.
    """
    top_k = F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))
    return F.filter(top_k, lambda entry: entry["item"].isNotNull())
