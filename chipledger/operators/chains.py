"""Resolve chains of any length in a logarithmic number of passes using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.sources.scratch import stage

# Each pass joins the same lookup table this many times, which quadruples the distance each
# pointer covers while that table is shuffled and rewritten only once.
_JUMPS_PER_PASS = 3


def resolve_chains(steps: DataFrame) -> DataFrame:
    """Return each `step` with the `hops` to the end of its chain and the last step's `value`.

    `steps` has a unique `step`, its `next_step` (null at the end of a chain) and any `value`.
    Chains may merge but must be acyclic. Both the first and the last step count as a hop.
    """
    pointers = stage(steps.select("step", "next_step", F.lit(1).alias("hops"), "value"))
    has_next = F.col("next_step").isNotNull()
    while not pointers.where(has_next).isEmpty():
        lookup = pointers.select(
            F.col("step").alias("landing"),
            F.struct("next_step", "hops", "value").alias("ahead"),
        )
        advanced = pointers.where(has_next)
        for _ in range(_JUMPS_PER_PASS):
            advanced = _pointer_jump(advanced, lookup)
        pointers = stage(pointers.where(~has_next).unionByName(advanced))
    return pointers.drop("next_step")


def _pointer_jump(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    # Resolved rows join on their own step: a null join key would send all of them to one task.
    has_next = F.col("next_step").isNotNull()
    return (
        pointers.withColumn("landing", F.coalesce("next_step", "step"))
        .join(lookup, "landing")
        .select(
            "step",
            F.when(has_next, F.col("ahead.next_step")).alias("next_step"),
            (F.col("hops") + F.when(has_next, F.col("ahead.hops")).otherwise(0)).alias(
                "hops"
            ),
            F.when(has_next, F.col("ahead.value"))
            .otherwise(F.col("value"))
            .alias("value"),
        )
    )
