"""Resolve each chip's final id, assuming that no rekey request is rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.chains import resolve_chains
from chipledger.operators.grouping import with_group_aggregates
from chipledger.operators.ordering import SortedGroups
from chipledger.plans.changes.feed import get_valid_rekeys
from chipledger.schema import CHIPS, REGISTRY_CHANGES
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.tables import read_tables


def _link_next_rekeys(rekeys: DataFrame) -> DataFrame:
    """Link each rekey to the next rekey whose source id equals its target id."""
    endpoints = rekeys.unpivot("change_id", ["chip_id", "new_chip_id"], "end", "id")
    is_source = F.col("end") == "chip_id"
    return (
        SortedGroups.of(endpoints, ["id"], ["change_id"])
        .with_next("next_step", F.when(is_source, F.col("change_id")))
        .where(~is_source)
        .rows()
        .selectExpr(
            "change_id AS step",
            "next_step",
            "(id AS final_id, change_id AS last_change_id) AS value",
        )
    )


def find_chain_ends(chips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the final id, hop count and id collision flag of each stored chip that is rekeyed."""
    rekeys = get_valid_rekeys(changes)
    ids = chips.select("id")
    first_steps = rekeys.groupBy(F.col("chip_id").alias("id")).agg(
        F.min("change_id").alias("step")
    )
    rekeyed = checkpoint_rows(
        first_steps.join(ids, "id")
        .join(resolve_chains(_link_next_rekeys(rekeys)), "step")
        .select("id", "hops", "value.*")
    )
    unchanged_ids = ids.join(first_steps, "id", "left_anti").select(
        F.col("id").alias("final_id"), F.lit(True).alias("occupied")
    )
    chain_ends = with_group_aggregates(
        rekeyed,
        ["final_id"],
        {"arrivals": F.count("*")},
        spread_by=["id"],
        refine=lambda final_ids: final_ids.join(unchanged_ids, "final_id", "left"),
    )
    has_collision = (F.col("arrivals") > 1) | F.col("occupied").isNotNull()
    return chain_ends.select(
        "id", "final_id", "hops", "last_change_id", has_collision.alias("shared")
    )


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chip's chain of rekey requests, of any length, to its final id."""
    return find_chain_ends(*read_tables(spark, data_dir, CHIPS, REGISTRY_CHANGES))
