"""Split a corpus into shards balanced by bytes, tokens and row count.

Documents with identical text form a group that is assigned to a single shard. Each group has a
demand vector of (bytes, tokens, rows). In decreasing order of demand, each group is assigned to
the shard that maximizes the dot product of demand and remaining capacity, among the shards with
enough byte capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

*Heavy* groups are bounded in number and are packed first. The rest are hash-partitioned into
buckets of bounded size (*lanes*), which are packed in parallel with the same heuristic, each into
its share of the remaining capacity. Only digests and sizes are shuffled.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id
from chipledger.operators.grouping import skew_join
from chipledger.operators.ordering import SortedGroups
from chipledger.operators.tasks import make_portable
from chipledger.sources.scratch import workspace
from chipledger.sources.tables import read_table

_DIMENSIONS = ["bytes", "tokens", "rows"]
# Bytes get the highest weight because they determine a shard's read time.
_WEIGHTS = np.array([4.0, 1.0, 1.0])
BYTES_TOLERANCE = 0.015
# A group is heavy if it exceeds 1 / _HEAVY_PARTS of a shard's capacity in any dimension.
_HEAVY_PARTS = 256


def rough_token_count(text: Column) -> Column:
    """Estimate tokens by counting alphanumeric runs and other non-whitespace characters."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    token_counter: Callable[[Column], Column] = rough_token_count,
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `size`, `n_tokens`, `text_crc32`, `shard` and `slot` for each document.

    `size` is the text's UTF-8 byte length plus one for a separator, and `token_counter` computes
    `n_tokens`. `slot` is the document's zero-based position within its shard, ordered by id.

    Null text is treated as empty, and all empty texts form one group. Groups are never split, even
    if larger than a shard. Ties are broken by digest and shard number, so the result is
    deterministic. Rows with a null id are dropped and duplicate rows are counted once. Empty input
    returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.col("text")
    doc_stats = select_docs_with_id(docs).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.zeroifnull(token_counter(text)).cast("bigint").alias("n_tokens"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    with workspace(docs.sparkSession) as stage:
        doc_stats = stage(doc_stats.distinct())
        demands = doc_stats.groupBy("digest").agg(
            F.sum("size"), F.sum("n_tokens"), F.count("*")
        )
        group_shards = _assign_groups_to_shards(
            stage(demands.toDF("digest", *_DIMENSIONS)), shards, groups_per_lane
        )
        assigned_docs = stage(
            skew_join(doc_stats, group_shards, ["digest"], ["doc_id"]).drop("digest")
        )
        sorted_shards = SortedGroups.of(
            assigned_docs, ["shard"], ["doc_id", "text_crc32"]
        )
    return (
        sorted_shards.with_number("slot")
        .rows()
        .selectExpr(
            "doc_id", "size", "n_tokens", "text_crc32", "shard", "slot - 1 AS slot"
        )
    )


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of `demands` to a bin, decrementing `capacity` (one row per bin) in place.

    Bytes stay balanced within a tolerance where item sizes allow: no bin exceeds the upper limit,
    and the last bytes are reserved for bins that would otherwise be underfilled, such as one whose
    row capacity was exhausted by a heavily duplicated text. Negative capacity is treated as zero.
    """
    bins = np.empty(len(demands), np.int32)
    weighted = demands * _WEIGHTS
    free_bytes = capacity[:, 0]
    slack = BYTES_TOLERANCE * demands[:, 0].sum() / len(capacity)
    for item in np.argsort(-(weighted * demands).sum(axis=1), kind="stable"):
        size = demands[item, 0]
        is_reserved = np.maximum(free_bytes - slack, 0).sum() > free_bytes.sum() - size
        fits = free_bytes >= min(
            slack if is_reserved else size - slack, free_bytes.max()
        )
        bins[item] = best_bin = np.where(
            fits, np.maximum(capacity, 0) @ weighted[item], -1
        ).argmax()
        capacity[best_bin] -= demands[item]
    return bins


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_lane: int
) -> DataFrame:
    """Assign a `shard` to each `digest`, with demands normalized to the capacity of one shard."""
    n_groups, *totals = groups.agg(F.count("*"), *map(F.sum, _DIMENSIONS)).first()
    shard_size = np.array([(total or 1) / shards for total in totals])
    largest_share = F.greatest(
        *(F.col(name) / float(x) for name, x in zip(_DIMENSIONS, shard_size))
    )
    is_heavy = largest_share > 1 / _HEAVY_PARTS

    # Safe to collect: there are fewer than _HEAVY_PARTS heavy groups per shard and dimension.
    capacity = np.ones((shards, len(shard_size)))
    heavy_assignments = _pack_groups(
        groups.where(is_heavy).toArrow().sort_by("digest"), shard_size, capacity
    )
    free_capacity = np.maximum(capacity, 1e-12)
    shares = free_capacity / free_capacity.sum(axis=0)

    def pack_lane(lane_groups: pa.Table) -> pa.Table:
        lane_groups = lane_groups.sort_by("digest")
        return _pack_groups(
            lane_groups,
            shard_size,
            shares * _demand_matrix(lane_groups, shard_size).sum(axis=0),
        )

    lane = F.pmod(
        F.xxhash64("digest"), F.lit(max(math.ceil(n_groups / groups_per_lane), 1))
    )
    lanes = groups.where(~is_heavy).withColumn("lane", lane).groupBy("lane")
    light_assignments = lanes.applyInArrow(
        make_portable(pack_lane), "digest binary, shard int"
    )
    return light_assignments.unionByName(
        groups.sparkSession.createDataFrame(heavy_assignments)
    )


def _demand_matrix(groups: pa.Table, shard_size: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]) / shard_size
    )


def _pack_groups(
    groups: pa.Table, shard_size: np.ndarray, capacity: np.ndarray
) -> pa.Table:
    bins = place_by_dot_product(_demand_matrix(groups, shard_size), capacity)
    return pa.table({"digest": groups["digest"], "shard": bins})


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with `slot` and the full row as `document`.

    Large shards are written by multiple tasks, with each file holding a contiguous range of slots.
    """
    unique_docs = docs.select("doc_id", F.struct("*").alias("document")).dropDuplicates(
        ["doc_id"]
    )
    assigned_docs = unique_docs.join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    ).drop("doc_id")
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shard sizes.

    `law` identifies the balancing guarantee. The shard count can't be increased incrementally, so
    `grown_shard` (the row's shard after adding one more shard) is null.
    """
    return assign_shards(read_table(spark, data_dir, DOCUMENTS), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )
