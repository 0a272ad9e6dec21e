"""Reports on pet age at implant. Implants with a null birth or implant date are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import ALMIZAR, BREZAL, CATS, TORDEN
from chipledger.functions.text import matches
from chipledger.plans.implants import all_implants, gap_days


def _select_listing_columns(implants: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    output_cols = ("pet_name", "species", "breed", "born_on", "implanted_on", "site")
    return implants.select(*also, *output_cols, gap_days().alias("gap_days"))


def filter_by_implant_age(
    implants: DataFrame,
    min_age: int,
    max_age: int,
    site: str | None = None,
    species: str | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return pets implanted between `min_age` and `max_age` days of age, inclusive.

    A `site` or `species` of None disables that filter. `also` lists extra columns to select.
    """
    condition = gap_days().between(min_age, max_age)
    if site is not None:
        condition &= matches("site", site)
    if species is not None:
        condition &= matches("species", species)
    return _select_listing_columns(implants.where(condition), also)


def implanted_at_age(spark: SparkSession, data_dir: str, days: int = 100) -> DataFrame:
    """List pets implanted at an exact age in days."""
    return filter_by_implant_age(all_implants(spark, data_dir), days, days).drop("site")


def implanted_at_age_at_site(
    spark: SparkSession, data_dir: str, days: int = 100, site: str = ALMIZAR
) -> DataFrame:
    """List pets implanted at an exact age in days at the given site."""
    return filter_by_implant_age(all_implants(spark, data_dir), days, days, site)


def implanted_in_age_range(
    spark: SparkSession,
    data_dir: str,
    min_age: int = 95,
    max_age: int = 105,
    site: str = BREZAL,
) -> DataFrame:
    """List pets implanted within an age range in days at the given site."""
    return filter_by_implant_age(all_implants(spark, data_dir), min_age, max_age, site)


def implanted_in_age_range_by_species(
    spark: SparkSession,
    data_dir: str,
    min_age: int = 90,
    max_age: int = 125,
    site: str = TORDEN,
    species: str = CATS,
) -> DataFrame:
    """List pets of one species implanted within an age range in days at the given site."""
    return filter_by_implant_age(
        all_implants(spark, data_dir), min_age, max_age, site, species
    )


def implanted_in_date_band(
    spark: SparkSession,
    data_dir: str,
    min_age: int = 95,
    max_age: int = 105,
    site: str = BREZAL,
) -> DataFrame:
    """List a site's implants dated `min_age` to `max_age` days after the birth date.

    Returns the same rows as `implanted_in_age_range`, using a date range predicate.
    """
    in_date_range = F.col("implanted_on").between(
        F.date_add("born_on", min_age), F.date_add("born_on", max_age)
    )
    return _select_listing_columns(
        all_implants(spark, data_dir).where(in_date_range & matches("site", site))
    )
