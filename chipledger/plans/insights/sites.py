"""Per-site chip inventory, reservation queues and monthly activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF, MIN_IMPLANT_AGE
from chipledger.functions.dates import month_starts, months_before, today
from chipledger.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    fingerprint,
)
from chipledger.functions.text import plain
from chipledger.operators.grouping import count_by_text
from chipledger.operators.ordering import SortedGroups
from chipledger.plans.implants import all_implants, is_reserved
from chipledger.schema import CHIPS, PETS, SITES, SPECIES
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.tables import read_tables


def _with_subtotals(
    base_df: DataFrame,
    dimension: str,
    grouping_sets: list[list[str]],
    aggregations: dict[str, Column],
) -> DataFrame:
    """Roll up `base_df` (one row per `plain_site` and `dimension`) to subtotals and a grand total.

    Each site uses one spelling across all its rows. The grand total is returned even for empty input.
    """
    canonical_site = F.min("site").over(Window.partitionBy("plain_site"))
    base_df = checkpoint_rows(base_df.withColumn("site", canonical_site))
    measures = [agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    grain = F.concat_ws(
        "_", *(F.when(F.grouping(key) == 0, key) for key in ("site", dimension))
    )
    return (
        base_df.groupingSets(grouping_sets, "site", dimension)
        .agg(grain.alias("grain"), *measures)
        .unionByName(
            base_df.agg(F.lit("total").alias("grain"), *measures),
            allowMissingColumns=True,
        )
        .select("grain", "site", dimension, *aggregations)
    )


def count_chips_by_status(chips: DataFrame, pets: DataFrame, as_of: date) -> DataFrame:
    """Count `chips` per site and status, with subtotals for each and a grand total."""
    first_pet_per_chip = pets.groupBy(F.col("chip_id").alias("id")).agg(
        F.min("id").alias("pet_id"), F.min_by("born_on", "id").alias("born_on")
    )
    status = (
        F.when(F.col("pet_id").isNull(), "unassigned")
        .when(is_reserved(as_of), "reserved")
        .when(F.col("born_on").isNull() | F.col("implanted_on").isNull(), "unknown")
        .otherwise("implanted")
    )
    chips_with_status = chips.join(first_pet_per_chip, "id", "left").withColumn(
        "status", status
    )
    return _with_subtotals(
        count_by_text(chips_with_status, ["site"], "chips", keys=["status"]),
        "status",
        [["site", "status"], ["site"], ["status"]],
        {"chips": F.coalesce(F.sum("chips"), F.lit(0))},
    )


def estimate_distinct_owners(implants: DataFrame) -> DataFrame:
    """Count implants and estimate distinct owners per site and year, per site and overall.

    HLL sketches are built once per raw site name and year, then merged for the coarser grains.
    """
    site_year_stats = (
        implants.where(F.col("implanted_on").isNotNull())
        .select(
            "site", F.year("implanted_on").alias("year"), plain("owner").alias("owner")
        )
        .withColumn("owner", fingerprint("owner"))
        .groupBy("site", "year")
        .agg(F.count("*").alias("implants"), distinct_sketch("owner").alias("owners"))
        .groupBy(plain("site").alias("plain_site"), "year")
        .agg(
            F.min("site").alias("site"),
            F.sum("implants").alias("implants"),
            F.hll_union_agg("owners").alias("owners"),
        )
    )
    aggregations = {
        "implants": F.coalesce(F.sum("implants"), F.lit(0)),
        "owners_estimate": distinct_estimate(F.hll_union_agg("owners")),
    }
    return _with_subtotals(
        site_year_stats, "year", [["site", "year"], ["site"]], aggregations
    )


def build_reservation_queues(implants: DataFrame, as_of: date) -> DataFrame:
    """Return each reservation with its due date and its position in the site's queue."""
    due_on = F.date_add("born_on", MIN_IMPLANT_AGE)
    reservations = implants.where(is_reserved(as_of)).select(
        *("pet_id", "pet_name", "owner", "code", "site"),
        due_on.alias("due_on"),
        F.datediff(due_on, today(as_of)).alias("days_left"),
        plain("site").alias("queue"),
    )
    queues = SortedGroups.of(reservations, ["queue"], ["due_on", "pet_id"])
    return queues.with_number("queue_no").rows().drop("queue")


def build_month_grid(
    implants: DataFrame, sites: DataFrame, species: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Count implants per catalog site and species in each of the last `months` calendar months."""
    start_date = F.trunc(months_before(as_of, months - 1), "month")
    recent_implants = implants.where(
        F.col("implanted_on").between(start_date, F.last_day(today(as_of)))
    )
    recent_implants = recent_implants.withColumn(
        "month_start", F.trunc("implanted_on", "month")
    )
    counts = count_by_text(
        recent_implants, ["site", "species"], "implants", ["month_start"]
    )
    counts = counts.drop("site", "species")

    def explode_by_month(catalog: DataFrame, dimension: str) -> DataFrame:
        return catalog.select(
            F.col("id").alias(f"{dimension}_id"),
            F.col("name").alias(dimension),
            plain("name").alias(f"plain_{dimension}"),
            F.explode(month_starts(start_date, today(as_of))).alias("month_start"),
        )

    # The grid is built from the catalogs only, so its size doesn't grow with the registry.
    grid = explode_by_month(sites, "site").join(
        explode_by_month(species, "species"), "month_start"
    )
    return grid.join(
        counts, ["plain_site", "plain_species", "month_start"], "left"
    ).select(
        *("site_id", "site", "species_id", "species", "month_start"),
        F.coalesce("implants", F.lit(0)).alias("implants"),
    )


def chip_status_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count implanted, reserved and unassigned chips per site, with subtotals and a grand total."""
    chips, pets = read_tables(spark, data_dir, CHIPS, PETS)
    return count_chips_by_status(chips, pets, as_of)


def approx_owners_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct owners served per site and year, per site and across all sites."""
    return estimate_distinct_owners(all_implants(spark, data_dir))


def reservations_due(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank each site's reserved chips by the date the pet reaches the minimum implant age."""
    return build_reservation_queues(all_implants(spark, data_dir), as_of)


def site_species_month_grid(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Count implants per site, species and month over the last `months` months, including zeros."""
    sites, species = read_tables(spark, data_dir, SITES, SPECIES)
    return build_month_grid(
        all_implants(spark, data_dir), sites, species, as_of, months
    )
