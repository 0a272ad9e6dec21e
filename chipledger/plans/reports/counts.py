"""Recent implant counts for a species: in total, per site and per month.

Date ranges have no upper bound, so future-dated chips are included. The DataFrame transforms
expect `implanted_on`, `site` and an `implants` column holding each row's pre-aggregated count.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF, BREZAL, CATS, DOGS
from chipledger.functions.dates import months_before
from chipledger.functions.text import matches
from chipledger.operators.grouping import sum_by_text
from chipledger.operators.screening import prune_by_id_ranges
from chipledger.plans.implants import count_implants_per_chip
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_keyed


def filter_recent_months(implants: DataFrame, as_of: date, months: int) -> DataFrame:
    """Return implants dated no earlier than `months` months before `as_of`."""
    return implants.where(F.col("implanted_on") >= months_before(as_of, months))


def count_all(implants: DataFrame) -> DataFrame:
    """Return a single row with the sum of `implants`, or 0 if the input is empty."""
    return implants.agg(F.coalesce(F.sum("implants"), F.lit(0)).alias("implants"))


def count_per_site(implants: DataFrame) -> DataFrame:
    """Sum `implants` per `site`, ordered by count descending."""
    counts = sum_by_text(implants, ["site"], "implants").drop("plain_site")
    return counts.orderBy(F.desc("implants"), "site")


def count_per_month_and_site(implants: DataFrame) -> DataFrame:
    """Sum `implants` per `year`, `month` and `site`, in descending order of date, then count."""
    with_year_month = implants.withColumns(
        {"year": F.year("implanted_on"), "month": F.month("implanted_on")}
    )
    counts = sum_by_text(with_year_month, ["site"], "implants", ["year", "month"]).drop(
        "plain_site"
    )
    return counts.orderBy(F.desc("year"), F.desc("month"), F.desc("implants"), "site")


def _read_recent_species_implants(
    spark: SparkSession, data_dir: str, as_of: date, species: str, months: int
) -> DataFrame:
    pets, chips = read_keyed(spark, data_dir, PETS, CHIPS)
    recent_chips = filter_recent_months(chips, as_of, months)
    pets = prune_by_id_ranges(pets, "chip_id", recent_chips.select("id"))
    return count_implants_per_chip(
        pets.where(matches("species", species)), recent_chips
    )


def species_count(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    species: str = DOGS,
    months: int = 12,
) -> DataFrame:
    """Count one species' implants over the last `months` months."""
    return count_all(
        _read_recent_species_implants(spark, data_dir, as_of, species, months)
    )


def species_count_by_site(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    species: str = DOGS,
    months: int = 12,
) -> DataFrame:
    """Count one species' implants per site, including null, over the last `months` months."""
    return count_per_site(
        _read_recent_species_implants(spark, data_dir, as_of, species, months)
    )


def monthly_count_at_site(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    species: str = CATS,
    site: str = BREZAL,
    months: int = 12,
) -> DataFrame:
    """Count one species' implants per month at one site over the last `months` months."""
    implants = _read_recent_species_implants(spark, data_dir, as_of, species, months)
    return count_per_month_and_site(implants.where(matches("site", site)))


def monthly_count_by_site(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    species: str = CATS,
    months: int = 6,
) -> DataFrame:
    """Count one species' implants per month and site over the last `months` months."""
    return count_per_month_and_site(
        _read_recent_species_implants(spark, data_dir, as_of, species, months)
    )
