"""Chip, pet and owner lookups by chip code, plus stored lookup functions for SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.literals import strings_to_df
from chipledger.functions.text import plain, normalize_sql
from chipledger.operators.grouping import skew_join
from chipledger.operators.keys import possible_holders
from chipledger.plans.loading.install import arranged
from chipledger.schema import CHIP_INTAKE, CHIPS, PETS
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_table
from chipledger.sources.views import Lookup

# Covers a case mismatch, a trailing space and a SQL injection attempt.
SAMPLE_CODES = ("k1", "K2 ", "K3' OR '1'='1")

_CHIP_COLUMNS = ("chip_id", "code", "implanted_on", "site")
_PET_COLUMNS = ("pet_id", "pet_name", "species", "owner")

PETS_BY_NAME = Lookup(
    "find_pets_by_name",
    (PETS,),
    f"""
    SELECT wanted AS asked, id, name, species, breed
    FROM $pets
    WHERE plain_name = {normalize_sql("wanted")}""",
)

CHIP_BY_CODE = Lookup(
    "trace_chip_code",
    (CHIPS, PETS),
    f"""
    WITH chip AS (SELECT * FROM $chips WHERE plain_code = {normalize_sql("wanted")}),
    ranges AS (SELECT DISTINCT id_range FROM chip),
    pet AS (
        SELECT /*+ BROADCAST(ranges) */ *
        FROM $pets LEFT SEMI JOIN ranges ON chip_id_range = id_range
    )
    SELECT wanted AS asked, answers.*
    FROM (
        SELECT if(pet.id IS NULL, 'spare', 'found') AS outcome, chip.id AS chip_id, code,
               implanted_on, site, pet.id AS pet_id, name AS pet_name, species, owner
        FROM chip LEFT JOIN pet ON pet.chip_id = chip.id
        UNION ALL
        SELECT 'unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
        FROM chip
        HAVING count(*) = 0
    ) AS answers""",
)

LOOKUPS = (PETS_BY_NAME, CHIP_BY_CODE)


def trace_codes(chips: DataFrame, pets: DataFrame, codes: DataFrame) -> DataFrame:
    """Look up the chips and pets for each distinct input `code`, which is returned as `asked`.

    `outcome` is "found", "spare" (chip without a pet) or "unknown" (no matching chip).
    Both large tables are prefiltered to avoid shuffling them for just a few codes.
    """
    distinct_codes = codes.select(F.col("code").alias("asked")).dropna().distinct()
    lookup_keys = stage(distinct_codes.withColumn("value", plain("asked")))
    candidate_chips = possible_holders(chips, "code", lookup_keys).withColumnRenamed(
        "id", "chip_id"
    )
    joined = stage(
        lookup_keys.join(
            candidate_chips.select("value", *_CHIP_COLUMNS), "value", "left"
        )
    )
    matched_chips = joined.where(F.isnotnull("chip_id"))

    candidate_pets = possible_holders(
        pets, "chip_id", matched_chips.selectExpr("chip_id AS value")
    )
    renamed = candidate_pets.withColumnsRenamed({"id": "pet_id", "name": "pet_name"})
    candidate_pets = stage(renamed.select("chip_id", *_PET_COLUMNS))
    unassigned_chips = matched_chips.join(
        candidate_pets.select("chip_id").distinct(), "chip_id", "left_anti"
    )
    outcome = F.when(F.isnull("chip_id"), "unknown").when(F.isnull("pet_id"), "spare")
    return (
        skew_join(candidate_pets, matched_chips, ["chip_id"], ["pet_id"])
        .unionByName(unassigned_chips, allowMissingColumns=True)
        .unionByName(joined.where(F.isnull("chip_id")), allowMissingColumns=True)
        .select(
            "asked",
            outcome.otherwise("found").alias("outcome"),
            *_CHIP_COLUMNS,
            *_PET_COLUMNS,
        )
    )


def look_up_codes(
    spark: SparkSession, registry: str, codes: str | DataFrame = ""
) -> DataFrame:
    """Look up the chip, pet and owner for a single code or for each `code` in a DataFrame.

    Codes are treated as data, so quotes, percent signs and underscores have no special meaning.
    """
    snapshot = Snapshot.open(spark, registry).holding(CHIPS, PETS)
    codes_df = (
        strings_to_df(spark, [codes], "code") if isinstance(codes, str) else codes
    )
    return trace_codes(snapshot.read_keyed(CHIPS), snapshot.read_keyed(PETS), codes_df)


def store_lookups(
    spark: SparkSession, registry: str, namespace: str | None = None
) -> DataFrame:
    """Register the code and name lookups as SQL table functions and return their qualified names.

    After `USE namespace`, any session can run `SELECT * FROM trace_chip_code('CHIP-1')`.
    """
    arranged(Snapshot.open(spark, registry)).publish(CHIPS, PETS, namespace=namespace)
    return strings_to_df(
        spark, [lookup.store(spark, registry) for lookup in LOOKUPS], "lookup_name"
    )


def trace_chip_codes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    codes: Sequence[str] = SAMPLE_CODES,
) -> DataFrame:
    """Register a registry's SQL lookups, then look up `codes` and all chip intake codes."""
    snapshot = Snapshot.open(spark, target).copy_from(data_dir, CHIPS, PETS)
    store_lookups(spark, snapshot.root)
    intake_codes = read_table(spark, data_dir, CHIP_INTAKE).select("code")
    return look_up_codes(
        spark, snapshot.root, intake_codes.union(strings_to_df(spark, codes, "code"))
    )
