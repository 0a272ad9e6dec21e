"""Build and write all thirteen standard reports for a given date in one run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import ALMIZAR, AS_OF, BREZAL, CATS, DOGS, TORDEN
from chipledger.functions.text import matches
from chipledger.operators.grouping import row_counts
from chipledger.plans.implants import join_implants
from chipledger.plans.reports import counts
from chipledger.plans.reports.ages import filter_by_implant_age
from chipledger.plans.reports.listings import get_recent_chips
from chipledger.plans.reports.pets import count_per_initial, count_per_owner
from chipledger.schema import CHIPS, PETS
from chipledger.sources.scratch import resolve_output_folder, stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, read_tables


def build_standard_reports(
    pets: DataFrame, chips: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the reports in report number order. Nine of them share one materialized join."""
    implants = stage(
        join_implants(pets, chips).select(
            "pet_name", "species", "breed", "born_on", "implanted_on", "site"
        )
    )
    dogs, cats = (
        implants.where(matches("species", species)).withColumn("implants", F.lit(1))
        for species in (DOGS, CATS)
    )
    dogs_last_12_months = counts.filter_recent_months(dogs, as_of, 12)
    cats_last_12_months = counts.filter_recent_months(cats, as_of, 12)
    cats_last_6_months = counts.filter_recent_months(cats, as_of, 6)
    return {
        "species_count": counts.count_all(dogs_last_12_months),
        "species_count_by_site": counts.count_per_site(dogs_last_12_months),
        "monthly_count_at_site": counts.count_per_month_and_site(
            cats_last_12_months.where(matches("site", BREZAL))
        ),
        "monthly_count_by_site": counts.count_per_month_and_site(cats_last_6_months),
        "implanted_at_age": filter_by_implant_age(implants, 100, 100).drop("site"),
        "implanted_at_age_at_site": filter_by_implant_age(implants, 100, 100, ALMIZAR),
        "implanted_in_age_range": filter_by_implant_age(implants, 95, 105, BREZAL),
        "implanted_in_age_range_by_species": filter_by_implant_age(
            implants, 90, 125, TORDEN, CATS
        ),
        "repeat_owners": count_per_owner(pets),
        "name_initial_count": count_per_initial(pets, "A"),
        "name_initials_count": count_per_initial(pets, "BCD"),
        "pets_with_chip": implants.select(
            F.col("pet_name").alias("name"), "species", "breed"
        ),
        "recent_chips": get_recent_chips(chips, as_of),
    }


def read_reports(spark: SparkSession, target: str, as_of: date) -> dict[str, DataFrame]:
    """Read the reports from the latest run for `as_of`, keyed by report name."""
    manifest = Snapshot.open(spark, f"{target}/{as_of}").manifest
    return {
        name: spark.read.parquet(*folders) for name, folders in manifest.folders.items()
    }


def run_report_suite(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, target: str | None = None
) -> DataFrame:
    """Write each standard report to its own folder under `target/<date>` and return row counts.

    Each table is opened once, so all reports read the same files. A rerun atomically replaces
    that date's reports without affecting other dates.
    """
    reports_by_name = build_standard_reports(
        *read_tables(spark, data_dir, PETS, CHIPS), as_of
    )
    reports = {Table(name, df.schema): df for name, df in reports_by_name.items()}
    snapshot = Snapshot.open(
        spark, f"{resolve_output_folder(spark, target)}/{as_of}"
    ).commit(reports)
    return row_counts(
        {report_no: snapshot.read(table) for report_no, table in enumerate(reports, 1)},
        "report_no",
    )
