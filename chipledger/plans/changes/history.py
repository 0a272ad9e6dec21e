"""Point-in-time views and chip histories derived from the change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import PINNED_TIMESTAMP
from chipledger.functions.dates import timestamp_literal
from chipledger.functions.text import plain
from chipledger.operators.grouping import skew_join, union_all
from chipledger.operators.ordering import SortedGroups, with_group_row_number
from chipledger.operators.updates import KeyedUpdate
from chipledger.plans.changes import feed
from chipledger.schema import CHIPS, REGISTRY_CHANGES, TAG_ATTEMPTS
from chipledger.sources.scratch import stage
from chipledger.sources.tables import read_tables


def get_past_and_current_values(
    stored: DataFrame, update: KeyedUpdate, changes: DataFrame, at: datetime, how: str
) -> DataFrame:
    """Return each updated column as of `at` (`<column>_then`) and as of now (`<column>_now`).

    Both are structs of the `value` and the `change_id` that set it (null for the stored value),
    computed in a single pass over the feed. If `how` is "inner", rows without changes are dropped.
    """
    time_filters = {
        "then": F.col("changed_at") <= timestamp_literal(at),
        "now": F.lit(True),
    }
    aliases = {
        (column, suffix): f"{column}_{suffix}"
        for column in update.columns
        for suffix in time_filters
    }
    latest_changes = (
        update.accepted(changes)
        .groupBy(F.col(update.key).alias("id"))
        .agg(
            *(
                F.max(F.when(time_filters[suffix], update.change_to(column))).alias(
                    name
                )
                for (column, suffix), name in aliases.items()
            )
        )
    )

    def wrap_stored_value(column: str) -> Column:
        return F.struct(
            F.lit(None).cast("bigint").alias("change_id"), F.col(column).alias("value")
        )

    value_columns = {
        name: F.coalesce(name, wrap_stored_value(column))
        for (column, _), name in aliases.items()
    }
    return (
        stored.join(latest_changes, "id", how)
        .withColumns(value_columns)
        .select("id", *value_columns)
    )


def build_site_periods(chips: DataFrame, changes: DataFrame) -> DataFrame:
    """Build numbered site validity periods per chip, ignoring updates to the same site."""
    stored = chips.select(F.col("id").alias("chip_id"), "site")
    site_updates = (
        feed.build_chip_update(feed.SET_SITE)
        .accepted(changes)
        .selectExpr("chip_id", "change_id", "changed_at", "new_text AS site")
        .distinct()
    )
    matched_updates = skew_join(
        site_updates, stored.toDF("chip_id", "stored_site"), ["chip_id"], ["change_id"]
    )

    def wrap_site(column: str) -> Column:
        """Wrap the site in a non-null struct so null sites compare and carry forward normally."""
        return F.struct(plain(column).alias("name"))

    later_periods = stage(
        SortedGroups.of(matched_updates, ["chip_id"], ["change_id"])
        .with_previous("came_from", wrap_site("site"))
        .where(wrap_site("site") != F.coalesce("came_from", wrap_site("stored_site")))
        .with_number("move_no")
        .with_next("valid_to", F.col("changed_at"))
        .rows()
        .select(
            "chip_id",
            (F.col("move_no") + 1).alias("period_no"),
            "site",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    first_period_ends = later_periods.where(F.col("period_no") == 2).select(
        "chip_id", F.col("valid_from").alias("valid_to")
    )
    first_periods = stored.join(first_period_ends, "chip_id", "left").withColumn(
        "period_no", F.lit(1)
    )
    return later_periods.unionByName(first_periods, allowMissingColumns=True)


def build_event_timeline(
    chips: DataFrame, changes: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return all events, numbered per chip id in `seq`. Ids are not resolved through rekeys."""
    sources = {
        CHIPS.name: chips.selectExpr(
            "id", "id", "to_timestamp_ntz(implanted_on)", "'implant'"
        ),
        REGISTRY_CHANGES.name: changes.select(
            "chip_id", "change_id", "changed_at", "op"
        ),
        TAG_ATTEMPTS.name: attempts.selectExpr(
            "chip_id",
            "attempt_id",
            "started_at",
            "if(error_code IS NULL, 'tag', 'tag_failed')",
        ),
    }
    events = union_all(
        df.toDF("chip_id", "origin_id", "happened_at", "event")
        .where("chip_id IS NOT NULL AND happened_at IS NOT NULL")
        .withColumn("origin", F.lit(table_name))
        for table_name, df in sources.items()
    )
    # Timestamp ties are broken by table name, which matches the order of `sources`.
    ordered = with_group_row_number(
        events, "seq", ["chip_id"], ["happened_at", "origin", "origin_id"]
    )
    return ordered.select(
        "chip_id", "seq", "origin", "origin_id", "happened_at", "event"
    )


def read_as_of(
    spark: SparkSession, data_dir: str, at: datetime = PINNED_TIMESTAMP
) -> DataFrame:
    """Return each chip's site as of the timestamp `at`, alongside its current site."""
    chips, changes = read_tables(spark, data_dir, CHIPS, REGISTRY_CHANGES)
    return get_past_and_current_values(
        chips, feed.build_chip_update(feed.SET_SITE), changes, at, "left"
    ).select(
        "id",
        F.col("site_then.value").alias("site_pinned"),
        F.col("site_then.change_id").alias("version_pinned"),
        F.col("site_now.value").alias("site_latest"),
        F.col("site_now.change_id").alias("version_latest"),
    )


def diff_snapshots(
    spark: SparkSession, data_dir: str, at: datetime = PINNED_TIMESTAMP
) -> DataFrame:
    """List the chip values that differ between `at` and now, using exact comparison."""
    chips, changes = read_tables(spark, data_dir, CHIPS, REGISTRY_CHANGES)
    update = feed.build_chip_update(*feed.CHIP_ASSIGNMENTS)
    comparisons = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"{column}_then.value").cast("string").alias("old_value"),
            F.col(f"{column}_now.value").cast("string").alias("new_value"),
        )
        for column in update.columns
    ]
    return (
        get_past_and_current_values(chips, update, changes, at, "inner")
        .select("id", F.inline(F.array(*comparisons)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def chip_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chip's site history as SCD Type 2 periods, with the latest one open-ended."""
    return build_site_periods(*read_tables(spark, data_dir, CHIPS, REGISTRY_CHANGES))


def chip_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge implants, changes and tagging attempts into one numbered history per chip."""
    return build_event_timeline(
        *read_tables(spark, data_dir, CHIPS, REGISTRY_CHANGES, TAG_ATTEMPTS)
    )
