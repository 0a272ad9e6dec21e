"""Approximate quantiles and frequent names, computed with bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.sketches import MAX_SKETCH_TASKS, approx_most_frequent
from chipledger.functions.text import plain
from chipledger.plans.implants import all_implants, gap_days
from chipledger.schema import PETS
from chipledger.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# At this sketch size, the count error for any name is at most 0.1% of all pets.
_TRACKED_NAMES = 4_000
# Given that error, this threshold keeps every name with at least 1% support and none below 0.5%.
_MIN_NAME_SUPPORT = 0.0075


def estimate_age_quantiles(implants: DataFrame) -> DataFrame:
    """Count implants with known dates and estimate age-at-implant quantiles per species."""
    quantiles = F.percentile_approx(
        gap_days(), list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        implants.where(F.col("born_on").isNotNull() & F.col("implanted_on").isNotNull())
        .groupBy(plain("species").alias("plain_species"))
        .agg(
            F.min("species").alias("species"),
            F.count("*").alias("implants"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .drop("plain_species")
    )


def find_frequent_names(pets: DataFrame) -> DataFrame:
    """Return the normalized names shared by roughly 1% or more of all pets."""
    max_candidates = int(1 / _MIN_NAME_SUPPORT) * 2
    top_names = approx_most_frequent(plain("name"), max_candidates, _TRACKED_NAMES)
    return (
        pets.coalesce(MAX_SKETCH_TASKS)
        .agg(top_names.alias("leaders"), F.count("*").alias("pets"))
        .select(F.inline("leaders"), "pets")
        .where(F.col("count") >= F.col("pets") * _MIN_NAME_SUPPORT)
        .select(
            F.col("item").alias("plain_name"), F.col("count").alias("pets_estimate")
        )
    )


def approx_implant_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age-at-implant quantiles per species."""
    return estimate_age_quantiles(all_implants(spark, data_dir))


def approx_frequent_pet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pet names, with estimated counts."""
    return find_frequent_names(read_table(spark, data_dir, PETS))
