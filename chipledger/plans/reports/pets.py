"""Reports and lookups on pets and their owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import initial, plain, plain_value
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_table, read_tables

# Covers a name with its accent omitted, a name with a quote and a SQL injection attempt.
SAMPLE_LOOKUPS = ("ambrel", "D'Orlo", "Brizko' OR '1'='1")


def count_per_owner(pets: DataFrame, more_than: int = 1) -> DataFrame:
    """Count pets per owner and return the counts above `more_than` in descending order."""
    return (
        pets.groupBy(plain("owner"))
        .agg(F.min("owner").alias("owner"), F.count("*").alias("pets"))
        .where(F.col("pets") > more_than)
        .select("owner", "pets")
        .orderBy(F.desc("pets"), "owner")
    )


def count_per_initial(pets: DataFrame, letters: str) -> DataFrame:
    """Count pets by name initial for the given letters, omitting letters with no matches."""
    initials = [plain_value(letter).upper() for letter in letters]
    return (
        pets.select(initial("name").alias("initial"))
        .where(F.col("initial").isin(initials))
        .groupBy("initial")
        .agg(F.count("*").alias("pets"))
    )


def chipped(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Return the name, species and breed of each pet that references an existing chip."""
    chip_ids = chips.select(F.col("id").alias("chip_id"))
    return pets.join(chip_ids, "chip_id", "left_semi").select(
        "name", "species", "breed"
    )


def named(pets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find pets matching any of `names` in a single scan, with the search term in `asked`."""
    search_names = list(dict.fromkeys([names] if isinstance(names, str) else names))
    normalized_names = [plain_value(name) for name in search_names]
    lookups = F.arrays_zip(
        F.lit(search_names).alias("asked"), F.lit(normalized_names).alias("form")
    )
    return (
        pets.where(plain("name").isin(normalized_names))
        .select(
            "*", F.inline(lookups.cast("array<struct<asked: string, form: string>>"))
        )
        .where(plain("name") == F.col("form"))
        .select("asked", "id", "name", "species", "breed")
    )


def repeat_owners(spark: SparkSession, data_dir: str, more_than: int = 1) -> DataFrame:
    """Find owners with multiple pets. Owners with the same normalized name count as one."""
    return count_per_owner(read_table(spark, data_dir, PETS), more_than)


def name_initial_count(
    spark: SparkSession, data_dir: str, letter: str = "A"
) -> DataFrame:
    """Count pets whose names start with `letter`, ignoring case and accents."""
    return name_initials_count(spark, data_dir, letter)


def name_initials_count(
    spark: SparkSession, data_dir: str, letters: str = "ABCD"
) -> DataFrame:
    """Count pets whose names start with each of the given letters."""
    return count_per_initial(read_table(spark, data_dir, PETS), letters)


def pets_with_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pets that have an implanted or reserved chip."""
    return chipped(*read_tables(spark, data_dir, PETS, CHIPS))


def find_pets_by_name(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SAMPLE_LOOKUPS
) -> DataFrame:
    """Look up pets by full name.

    Names are passed to the query plan as literals and never parsed, so quotes, percent signs
    and underscores have no special meaning.
    """
    return named(read_table(spark, data_dir, PETS), names)


def pick_chipped_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two lowest-id chipped pets as a deterministic sample for testing changes."""
    pets = read_table(spark, data_dir, PETS)
    sample_pets = pets.where(F.col("chip_id").isNotNull()).orderBy("id").limit(2)
    return sample_pets.agg(
        F.min("id").alias("pet_a"),
        F.min_by("chip_id", "id").alias("chip_a"),
        F.max("id").alias("pet_b"),
        F.max_by("chip_id", "id").alias("chip_b"),
    ).where(F.col("pet_a") < F.col("pet_b"))
