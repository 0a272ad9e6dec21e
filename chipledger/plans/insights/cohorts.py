"""Pet and owner cohort analysis.

Medians in this module are exact. Spark pre-aggregates counts per distinct value before the
shuffle, and the values are day counts, so their cardinality is low.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.dates import today
from chipledger.functions.text import plain
from chipledger.plans.implants import all_implants, gap_days
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_tables

_DAYS_PER_YEAR = 365


def compute_cohort_coverage(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Compute pet count, chip coverage and median age at implant per species and birth year."""
    chips = chips.select(
        F.col("id").alias("chip_id"), "implanted_on", F.lit(True).alias("chipped")
    )
    # Pets with a null join key bypass the join, where they would all land in one partition.
    has_chip_id = F.col("chip_id").isNotNull()
    enriched_pets = (
        pets.where(has_chip_id)
        .join(chips, "chip_id", "left")
        .unionByName(pets.where(~has_chip_id), allowMissingColumns=True)
    )
    counts = enriched_pets.groupBy(
        "species",
        F.year("born_on").alias("birth_year"),
        "chipped",
        gap_days().alias("gap"),
    ).count()
    pet_count = F.sum("count")
    chipped_count = F.sum(F.when(F.col("chipped"), F.col("count")).otherwise(0))
    return (
        counts.groupBy(plain("species").alias("plain_species"), "birth_year")
        .agg(
            F.min("species").alias("species"),
            pet_count.alias("pets"),
            chipped_count.alias("chipped"),
            (chipped_count / pet_count).alias("coverage"),
            F.percentile("gap", 0.5, F.col("count")).alias("median_gap_days"),
        )
        .select(
            "species", "birth_year", "pets", "chipped", "coverage", "median_gap_days"
        )
    )


def compute_cohort_retention(implants: DataFrame, as_of: date) -> DataFrame:
    """Compute owner return rate and median days to the second visit, by year of first visit."""
    # Count at most one visit per owner per calendar day, regardless of the number of pets.
    visits = (
        implants.where(F.col("implanted_on") <= today(as_of))
        .groupBy(plain("owner"))
        .agg(F.sort_array(F.collect_set("implanted_on")).alias("days"))
    )
    owners = visits.selectExpr(
        "year(days[0]) AS first_year", "datediff(get(days, 1), days[0]) AS wait"
    )
    return owners.groupBy("first_year").agg(
        F.count("*").alias("owners"),
        F.count("wait").alias("returned"),
        F.count_if(F.col("wait") <= _DAYS_PER_YEAR).alias("returned_in_year"),
        (F.count("wait") / F.count("*")).alias("return_rate"),
        F.median("wait").alias("median_days"),
    )


def chip_coverage_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chip coverage and median age at implant per species and birth year."""
    return compute_cohort_coverage(*read_tables(spark, data_dir, PETS, CHIPS))


def owner_return_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how often and how soon owners return with another pet."""
    return compute_cohort_retention(all_implants(spark, data_dir), as_of)
