"""Listings of chips, implants and pets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.dates import days_before
from chipledger.functions.text import collation_key
from chipledger.operators.ordering import numbered, with_row_number_and_dense_rank
from chipledger.plans.implants import all_implants
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_table

# Pages ending at or before this row use a top-k query, in which every task keeps k rows.
# Deeper pages assign row numbers to the whole listing with a distributed sort instead.
_TOP_K_ROWS = 2_000


def get_recent_chips(chips: DataFrame, as_of: date, days: int = 10) -> DataFrame:
    """Return code, date and site for chips dated no earlier than `days` days before `as_of`."""
    is_recent = F.col("implanted_on") >= days_before(as_of, days)
    return chips.where(is_recent).select("code", "implanted_on", "site")


def get_listing_page(implants: DataFrame, skip: int, size: int) -> DataFrame:
    """Return rows `skip` + 1 to `skip` + `size`, by implant date descending with nulls last."""
    output_cols = ["pet_id", "pet_name", "chip_id", "code", "implanted_on", "site"]
    sort_keys = [F.desc_nulls_last("implanted_on"), "chip_id", "pet_id"]
    df = implants.select(output_cols)
    if skip + size <= _TOP_K_ROWS:
        line_no = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint") + skip
        page = (
            df.orderBy(*sort_keys)
            .offset(skip)
            .limit(size)
            .withColumn("line_no", line_no)
        )
    else:
        numbered_df = numbered(df, "line_no", sort_keys)
        page = numbered_df.where(F.col("line_no").between(skip + 1, skip + size))
    return page.select("line_no", *output_cols).orderBy("line_no")


def build_pet_register(pets: DataFrame) -> DataFrame:
    """Assign `line_no` and `owner_no`, ordering by owner and name collation keys, then id."""
    df = pets.selectExpr("owner", "id AS pet_id", "name AS pet_name", "species")
    sort_keys = [collation_key("pet_name"), "pet_id"]
    return with_row_number_and_dense_rank(
        df, "line_no", "owner_no", collation_key("owner"), sort_keys
    )


def recent_chips(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 10
) -> DataFrame:
    """List chips dated within the last `days` days or later, including unassigned chips."""
    return get_recent_chips(read_table(spark, data_dir, CHIPS), as_of, days)


def implant_listing_page(
    spark: SparkSession, data_dir: str, skip: int = 1000, size: int = 100
) -> DataFrame:
    """Fetch one page of the complete implant listing. Pages never overlap or leave a gap."""
    return get_listing_page(all_implants(spark, data_dir), skip, size)


def alphabetical_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all owners and their pets in alphabetical order, collating N-tilde with N.

    Spaces sort first, then punctuation, symbols, digits, Latin letters and other scripts.
    Names with the same collation key are treated as one owner.
    """
    return build_pet_register(read_table(spark, data_dir, PETS))
