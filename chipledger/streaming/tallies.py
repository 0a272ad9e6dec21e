"""Running counts and rankings of implants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.text import plain
from chipledger.operators.grouping import top_n_per_group
from chipledger.operators.screening import prune_by_id_ranges
from chipledger.plans.implants import is_reserved, join_implants
from chipledger.schema import BIGINT, CHIPS, DATE, INT, PETS, STRING
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, columns, read_stream
from chipledger.streaming.increments import (
    KeyedTable,
    process_available_batches,
    read_static_table,
)

MONTHLY_IMPLANTS = KeyedTable(
    Table(
        "monthly_implants",
        columns(
            month_start=DATE,
            plain_site=STRING,
            plain_species=STRING,
            site=STRING,
            species=STRING,
            implants=BIGINT,
            reserved=BIGINT,
        ),
    ),
    keys=["month_start", "plain_site", "plain_species"],
)

FIRST_DAILY_IMPLANTS = KeyedTable(
    Table(
        "daily_firsts",
        columns(
            implanted_on=DATE,
            day_rank=INT,
            chip_id=BIGINT,
            code=STRING,
            pet_id=BIGINT,
            pet_name=STRING,
        ),
    ),
    keys=["implanted_on", "day_rank"],
)


def stream_monthly_implants(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    files_per_increment: int | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Maintain implant and reservation counts per month, site and species from the pet stream.

    Chips are read from `registry` if given, otherwise from `data_dir`. With a registry, each
    micro-batch scans only the chip id ranges that its pets reference.
    """

    def merge_counts(state: Snapshot, pets: DataFrame) -> dict[Table, DataFrame]:
        chips = read_static_table(state.spark, registry or data_dir, CHIPS)
        batch_counts = (
            join_implants(pets, prune_by_id_ranges(chips, "id", pets.select("chip_id")))
            .where(F.col("implanted_on").isNotNull())
            .groupBy(
                F.trunc("implanted_on", "month").alias("month_start"), "site", "species"
            )
            .agg(
                F.count("*").alias("implants"),
                F.count_if(is_reserved(as_of)).alias("reserved"),
            )
            .withColumns(
                {"plain_site": plain("site"), "plain_species": plain("species")}
            )
        )
        agg_funcs = {
            "site": F.min,
            "species": F.min,
            "implants": F.sum,
            "reserved": F.sum,
        }
        return MONTHLY_IMPLANTS.merge(state, batch_counts, agg_funcs)

    pets = read_stream(spark, data_dir, PETS, files_per_increment)
    counts = process_available_batches(
        Snapshot.open(spark, target), MONTHLY_IMPLANTS, pets, merge_counts
    )
    return counts.drop("plain_site", "plain_species")


def stream_first_five_per_day(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    files_per_increment: int | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Maintain each day's first five implants by chip id. Late rows may change the ranking.

    Pets are read from `registry` if given, otherwise from `data_dir`. With a registry, each
    micro-batch scans only the ranges that cover its chip ids.
    """

    def update_rankings(state: Snapshot, chips: DataFrame) -> dict[Table, DataFrame]:
        current_top = FIRST_DAILY_IMPLANTS.read(state).withColumnRenamed(
            "day_rank", "old_rank"
        )
        pets = read_static_table(state.spark, registry or data_dir, PETS)
        implants = join_implants(
            prune_by_id_ranges(pets, "chip_id", chips.select("id")), chips
        )
        completed_implants = implants.where(
            (F.col("implanted_on") <= as_of) & ~is_reserved(as_of)
        )
        candidates = current_top.unionByName(
            completed_implants, allowMissingColumns=True
        ).select(current_top.columns)
        ranked = top_n_per_group(
            candidates, ["implanted_on"], ["chip_id", "pet_id"], 5, "day_rank"
        )
        return FIRST_DAILY_IMPLANTS.upsert(
            state, ranked.where("NOT day_rank <=> old_rank")
        )

    chips = read_stream(spark, data_dir, CHIPS, files_per_increment)
    return process_available_batches(
        Snapshot.open(spark, target), FIRST_DAILY_IMPLANTS, chips, update_rankings
    )
