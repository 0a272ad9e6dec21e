"""Implants: pets joined to their chips, the base dataset for most reports.

Soft-delete flags are ignored here and in all reports.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import MIN_IMPLANT_AGE
from chipledger.functions.dates import days_before
from chipledger.operators.id_sets import IdSet
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_tables

_PET_COLUMNS = ("pet_id", "pet_name", "species", "breed", "born_on", "owner")
_CHIP_COLUMNS = ("code", "implanted_on", "site", "notes")


def join_implants(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Inner join pets to chips on `chip_id`, returning one row per matched pet.

    Both tables grow, so there is no join hint. Downstream filters and projections are pushed below
    the join, and Spark picks the strategy from the resulting size of each side. If many pets
    reference one chip, adaptive query execution (AQE) splits the skewed partition.
    """
    return (
        pets.withColumnsRenamed({"id": "pet_id", "name": "pet_name"})
        .join(chips.withColumnRenamed("id", "chip_id"), "chip_id")
        .select(*_PET_COLUMNS, "chip_id", *_CHIP_COLUMNS)
    )


def count_implants_per_chip(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Return each linked chip with its `implants` count, for jobs that only need counts.

    Such jobs would shuffle only the pets' join key. Repeated keys compress so well that AQE's
    size-based skew detection misses them, so the counts are aggregated before the join.
    """
    implant_counts = pets.groupBy(F.col("chip_id").alias("id")).agg(
        F.count("*").alias("implants")
    )
    return chips.join(implant_counts, "id")


def full_outer_join_pets_and_chips(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Return one row per pet, with its chip or nulls, plus one row per unlinked chip.

    The join is built as a union of three parts because Spark cannot split skewed partitions in a
    native full outer join, and all pets with a null join key would land in one partition.
    """
    pets = pets.withColumnsRenamed(
        {"id": "pet_id", "deleted": "pet_deleted", "chip_id": "link"}
    )
    chips = chips.withColumnsRenamed({"id": "chip_id", "deleted": "chip_deleted"})
    join_condition = F.col("link") == F.col("chip_id")
    chips = chips.where("chip_id IS NOT NULL")
    unlinked_chips = IdSet.of(pets.select("link")).outside(chips, "chip_id")
    return (
        pets.where("link IS NOT NULL")
        .join(chips, join_condition, "left")
        .unionByName(pets.where("link IS NULL"), allowMissingColumns=True)
        .unionByName(unlinked_chips, allowMissingColumns=True)
        .drop("link")
    )


def all_implants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pet that has a chip, together with that chip."""
    return join_implants(*read_tables(spark, data_dir, PETS, CHIPS))


def gap_days() -> Column:
    """Return the signed number of days from birth to implant, or null if either date is null."""
    return F.datediff("implanted_on", "born_on")


def is_reserved(as_of: date) -> Column:
    """Return whether the pet is below the minimum implant age, or null without a birth date."""
    return F.col("born_on") > days_before(as_of, MIN_IMPLANT_AGE)
