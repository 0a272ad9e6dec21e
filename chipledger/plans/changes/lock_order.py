"""Detect lock order inversions between pets and chips, which can cause deadlocks.

An *access* (a row of `touches`) is a transaction's first change to a pet or chip. A
*co-occurrence* is a pet and a chip accessed in the same transaction, with their order.

Rows that are not accessed both before and after the other entity type are filtered out first, and
transactions with the same access order are deduplicated. A bulk transaction may still have too
many co-occurrences to enumerate, so only low-fanout accesses are paired directly. The remaining
bulk accesses are looked up only for candidate pairs, which keeps the result complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.grouping import skew_join, with_group_aggregates
from chipledger.operators.inequality import dominated_pairs
from chipledger.operators.ordering import SortedGroups
from chipledger.schema import REGISTRY_CHANGES
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.tables import read_table

_BULK_THRESHOLD = 64
_PAIR_KEYS = ["pet_id", "chip_id"]


def _get_bidirectional_accesses(changes: DataFrame) -> DataFrame:
    """Return accesses to rows seen both before and after the other entity type in the feed."""
    accesses = checkpoint_rows(
        changes.unpivot(["txn_id", "change_id"], _PAIR_KEYS, "kind", "id")
        .where(F.col("id").isNotNull())
        .groupBy("txn_id", (F.col("kind") == "chip_id").alias("is_chip"), "id")
        .agg(F.min("change_id").alias("at"))
    )
    txn_bounds = {
        f"{bound}_{entity}": F.expr(
            f"{bound}(at) FILTER (WHERE is_chip = {entity == 'chip'})"
        )
        for bound in ("min", "max")
        for entity in ("pet", "chip")
    }
    flagged = with_group_aggregates(
        accesses, ["txn_id"], txn_bounds, spread_by=["id"]
    ).selectExpr(
        *accesses.columns,
        "at < if(is_chip, max_pet, max_chip) AS leads",
        "at > if(is_chip, min_pet, min_chip) AS trails",
    )
    return with_group_aggregates(
        stage(flagged.where("leads OR trails")),
        ["is_chip", "id"],
        {"two_sided": F.bool_or("leads") & F.bool_or("trails") & (F.count("*") > 1)},
        spread_by=["txn_id"],
        refine=lambda df: df.where("two_sided"),
    ).select(accesses.columns)


def _deduplicate_access_orders(touches: DataFrame) -> DataFrame:
    """Keep the first transaction per access order, with the transaction count as `weight`.

    An order is identified by a 128-bit hash of consecutive access pairs and whether they tie.
    """
    ordered = SortedGroups.of(touches, ["txn_id"], ["at", "is_chip"])
    transition = F.expr(
        "(is_chip, id, before.is_chip AS a, before.id AS b, before.at = at AS tied)"
    )
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(name), transition)).alias(name)
        for name in ("high", "low")
    ]
    first_txns = (
        ordered.with_previous("before", F.struct("is_chip", "id", "at"))
        .rows()
        .groupBy("txn_id")
        .agg(*hash_parts)
        .groupBy("high", "low")
        .agg(F.min("txn_id").alias("txn_id"), F.count("*").alias("weight"))
    )
    return skew_join(touches, first_txns.select("txn_id", "weight"), ["txn_id"], ["id"])


def _get_shared_accesses(touches: DataFrame) -> DataFrame:
    """Return accesses to rows shared by multiple transactions, with an `in_bulk` flag.

    Comparing transactions costs one step per transaction that accesses a row. A row whose
    transaction count exceeds its fanout is cheaper to pair directly, so it isn't flagged as bulk.
    """
    shared_accesses = with_group_aggregates(
        touches,
        ["is_chip", "id"],
        {"txns": F.count("*")},
        spread_by=["txn_id"],
        refine=lambda df: df.where(F.col("txns") > 1),
    )
    mixed_txn_accesses = with_group_aggregates(
        checkpoint_rows(shared_accesses),
        ["txn_id"],
        {"pets": F.count_if(~F.col("is_chip")), "chips": F.count_if("is_chip")},
        spread_by=["id"],
        refine=lambda txns: txns.where(F.least("pets", "chips") > 0),
    )
    fanout = F.when(F.col("is_chip"), F.col("pets")).otherwise(F.col("chips"))
    is_bulk_txn = F.least("pets", "chips") > _BULK_THRESHOLD
    in_bulk = is_bulk_txn & (fanout > F.col("txns"))
    return mixed_txn_accesses.select(*touches.columns, in_bulk.alias("in_bulk"))


def _split_pet_and_chip_accesses(touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    pets = touches.where("NOT is_chip").selectExpr(
        "txn_id", "id AS pet_id", "at AS pet_at"
    )
    chips = touches.where("is_chip")
    return pets, chips.selectExpr("txn_id", "id AS chip_id", "at AS chip_at", "weight")


def _find_bulk_inversions(bulk_accesses: DataFrame) -> DataFrame:
    """Find pairs accessed pet-first in one bulk transaction and chip-first in another."""
    # Bitwise NOT reverses the sort order, so the pet must be lower on both axes.
    other_accesses = bulk_accesses.selectExpr(
        "is_chip", "id", "txn_id AS other", "~at AS reversed_at"
    )
    shared_accesses = (
        bulk_accesses.join(other_accesses, ["is_chip", "id"])
        .where(F.col("txn_id") != F.col("other"))
        .withColumnRenamed("is_chip", "is_high")
    )
    pairs = dominated_pairs(shared_accesses, ["txn_id", "other"], ["at", "reversed_at"])
    return pairs.select("low_id", "high_id").toDF(*_PAIR_KEYS)


def _sightings(touches: DataFrame) -> DataFrame:
    """Return all co-occurrences of pairs accessed in both orders. May include other pairs."""
    bulk_accesses = touches.where("in_bulk")
    all_pets, all_chips = _split_pet_and_chip_accesses(touches)
    if bulk_accesses.isEmpty():
        return all_pets.join(all_chips, "txn_id")

    non_bulk_pets, non_bulk_chips = _split_pet_and_chip_accesses(
        touches.where(~F.col("in_bulk"))
    )
    bulk_pets, bulk_chips = _split_pet_and_chip_accesses(bulk_accesses)
    direct_pairs = checkpoint_rows(
        non_bulk_pets.join(all_chips, "txn_id").union(
            bulk_pets.join(non_bulk_chips, "txn_id")
        )
    )
    candidate_pairs = (
        direct_pairs.select(_PAIR_KEYS)
        .unionByName(_find_bulk_inversions(bulk_accesses))
        .distinct()
    )
    bulk_pairs = candidate_pairs.join(bulk_pets, "pet_id").join(
        bulk_chips, ["txn_id", "chip_id"]
    )
    return direct_pairs.unionByName(bulk_pairs)


def find_lock_order_inversions(changes: DataFrame) -> DataFrame:
    """Return each inverted pair with its transaction count per order and first transaction id."""
    accesses = stage(
        _deduplicate_access_orders(stage(_get_bidirectional_accesses(changes)))
    )
    return (
        _sightings(checkpoint_rows(_get_shared_accesses(accesses)))
        .where(F.col("pet_at") != F.col("chip_at"))
        .groupBy(_PAIR_KEYS)
        .agg(
            F.expr("sum(if(pet_at < chip_at, weight, 0)) AS pet_first"),
            F.expr("sum(if(chip_at < pet_at, weight, 0)) AS chip_first"),
            F.min("txn_id").alias("first_txn_id"),
        )
        .where(F.least("pet_first", "chip_first") > 0)
    )


def opposite_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pet and chip pairs that different transactions change in opposite orders."""
    return find_lock_order_inversions(read_table(spark, data_dir, REGISTRY_CHANGES))
