"""Data quality checks for issues in stored data that table constraints do not prevent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF, MAX_IMPLANT_AGE, MIN_IMPLANT_AGE
from chipledger.functions.dates import today
from chipledger.functions.text import plain
from chipledger.operators.grouping import union_all, with_group_aggregates
from chipledger.plans.implants import all_implants, gap_days, is_reserved
from chipledger.plans.views.breeds import PAIRED_BREEDS
from chipledger.schema import BREEDS, CHIPS, PETS, SITES, SPECIES
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.tables import read_table, read_tables


def _count_spellings(df: DataFrame, *text_cols: str) -> DataFrame:
    """Pre-aggregate rows by raw value so only distinct values are joined to the catalogs."""
    return (
        df.groupBy(*text_cols)
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
        .withColumns({f"plain_{column}": plain(column) for column in text_cols})
    )


def find_catalog_mismatches(
    chips: DataFrame,
    pets: DataFrame,
    sites: DataFrame,
    species: DataFrame,
    breeds: DataFrame,
) -> DataFrame:
    """Find sites, species and breeds of known species that have no matching catalog entry."""
    known_sites = sites.select(plain("name").alias("plain_site"))
    known_species = species.select(plain("name").alias("plain_species"))
    known_breeds = PAIRED_BREEDS.over(breeds, species).select(
        plain("species").alias("plain_species"), plain("breed").alias("plain_breed")
    )
    pet_counts = _count_spellings(pets, "species", "breed")
    unmatched = {
        "site": _count_spellings(chips, "site").join(
            known_sites, "plain_site", "left_anti"
        ),
        "species": pet_counts.join(known_species, "plain_species", "left_anti"),
        "breed": pet_counts.join(known_species, "plain_species", "left_semi").join(
            known_breeds, ["plain_species", "plain_breed"], "left_anti"
        ),
    }
    mismatches = union_all(
        df.where(F.col(field).isNotNull()).select(
            F.lit(field).alias("problem"),
            F.col(field).alias("bad_value"),
            (F.col("species") if field == "breed" else F.lit(None)).alias("species"),
            "row_count",
            "first_id",
        )
        for field, df in unmatched.items()
    )
    return (
        mismatches.groupBy("problem", plain("bad_value"), plain("species"))
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("bad_value", "species", "first_id")
            ),
            F.sum("row_count").alias("row_count"),
        )
        .select(mismatches.columns)
    )


def find_date_anomalies(implants: DataFrame, as_of: date) -> DataFrame:
    """Return implants with date anomalies, recording the first failed check in `problem`."""
    age_days = gap_days()
    anomaly_type = (
        F.when(age_days.isNull(), "missing_date")
        .when(F.col("implanted_on") > today(as_of), "future")
        .when(age_days < 0, "before_birth")
        .when((age_days < MIN_IMPLANT_AGE) & ~is_reserved(as_of), "too_young")
        .when(age_days > MAX_IMPLANT_AGE, "too_old")
    )
    output_cols = ("pet_id", "chip_id", "site", "born_on", "implanted_on")
    classified = implants.select(
        *output_cols, age_days.alias("gap_days"), anomaly_type.alias("problem")
    )
    return classified.where(F.col("problem").isNotNull())


def find_duplicate_pets(pets: DataFrame) -> DataFrame:
    """Return pets duplicated on owner, name, species and birth date, with group statistics."""
    match_keys = ["owner", "name", "species", "born_on"]
    hashed = (
        pets.where("born_on IS NOT NULL")
        .withColumns({column: plain(column) for column in ("owner", "name", "species")})
        .select("id", "chip_id", *match_keys, F.xxhash64(*match_keys).alias("hash"))
    )
    # The hash prefilter eliminates most pets; grouping on the full key resolves hash collisions.
    duplicate_hashes = stage(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    aggregates = {
        "first_id": F.min("id"),
        "registrations": F.count("*"),
        "chips": F.count_distinct("chip_id"),
    }
    candidates = checkpoint_rows(hashed.join(duplicate_hashes, "hash", "left_semi"))
    grouped = with_group_aggregates(
        candidates, match_keys, aggregates, spread_by=["id"]
    )
    return grouped.where("registrations > 1").select("id", *aggregates)


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-text site, species and breed values that are missing from the catalogs."""
    return find_catalog_mismatches(
        *read_tables(spark, data_dir, CHIPS, PETS, SITES, SPECIES, BREEDS)
    )


def implant_date_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List implants whose dates are missing, invalid or outside the expected age range."""
    return find_date_anomalies(all_implants(spark, data_dir), as_of)


def duplicate_pet_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pets that are registered more than once."""
    return find_duplicate_pets(read_table(spark, data_dir, PETS))
