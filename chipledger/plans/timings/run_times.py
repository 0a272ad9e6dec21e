"""Median run times from raw report timings. Runs with an unknown variant are excluded."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipledger.functions.dates import (
    micros_between,
    timestamp_literal,
    truncate_to_seconds,
)
from chipledger.functions.text import match_choice
from chipledger.operators.medians import exact_median
from chipledger.operators.ordering import with_group_row_number, with_new_ids
from chipledger.schema import BIGINT, RUN_TIMES, STRING, TIMESTAMP, VARIANTS
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, columns, read_table, read_verified

_BASELINE = "BASE"
_MEASUREMENT_KEYS = ("measurement_id", "query_code", "variant")
_RUN_COLUMNS = {1: "run1_us", 2: "run2_us", 3: "run3_us"}

RUN_SUMMARY = Table(
    "run_summary",
    columns(
        id=BIGINT,
        measurement_id=BIGINT,
        query_code=STRING,
        variant=STRING,
        **dict.fromkeys(_RUN_COLUMNS.values(), BIGINT),
        median_us=BIGINT,
        measured_at=TIMESTAMP,
    ),
)


def get_run_durations(run_times: DataFrame) -> DataFrame:
    """Normalize variant names, drop unknown variants and add each run's duration as `micros`."""
    return run_times.withColumns(
        {
            "variant": match_choice("variant", VARIANTS),
            "micros": micros_between(F.col("started_at"), F.col("ended_at")),
        }
    ).where(F.col("variant").isNotNull())


def micros_to_millis(micros: Column) -> Column:
    """Convert microseconds to milliseconds at scale 2, using decimals so ties round exactly."""
    return (micros.cast("decimal(22,1)") / 1000).cast("decimal(20,2)")


def summarize_runs(run_times: DataFrame) -> DataFrame:
    """Pivot each measurement's three runs into one row, with a median if all are non-null."""
    run_cols = [
        F.max(F.when(F.col("run") == run_number, F.col("micros"))).alias(name)
        for run_number, name in _RUN_COLUMNS.items()
    ]
    # Nulls sort first, so a non-null first element means all three durations are present.
    sorted_durations = F.sort_array(F.array(*_RUN_COLUMNS.values()))
    return (
        get_run_durations(run_times)
        .groupBy(*_MEASUREMENT_KEYS)
        .agg(*run_cols)
        .withColumn(
            "median_us", F.when(sorted_durations[0].isNotNull(), sorted_durations[1])
        )
    )


def compare_variants(run_times: DataFrame) -> DataFrame:
    """Compute the exact median duration per report and variant, and its ratio to the baseline."""
    medians = exact_median(
        get_run_durations(run_times.distinct()), ["query_code", "variant"], "micros"
    )
    median = F.col("median").cast("double")
    report_window = Window.partitionBy("query_code")
    baseline = F.max(F.when(F.col("variant") == _BASELINE, median)).over(report_window)
    return medians.select(
        "query_code",
        "variant",
        F.col("count").alias("runs"),
        median.alias("median_us"),
        micros_to_millis(F.col("median")).alias("median_ms"),
        F.try_divide(median, baseline).alias("ratio_to_base"),
    )


def save_run_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    saved_at: datetime | None = None,
) -> DataFrame:
    """Aggregate raw timings into three-run summaries and append them to the results table.

    Creates the table if it does not exist. Each summary gets a new id and the `saved_at`
    timestamp (default: now in UTC). Summaries already stored with identical values are skipped.
    """
    snapshot = Snapshot.open(spark, target)
    existing = snapshot.read(RUN_SUMMARY)
    summaries = checkpoint_rows(
        summarize_runs(read_verified(spark, data_dir, RUN_TIMES))
    )
    new_summaries = summaries.subtract(existing.select(summaries.columns))
    measured_at = truncate_to_seconds(
        timestamp_literal(saved_at or datetime.now(UTC).replace(tzinfo=None))
    )
    inserts = with_new_ids(new_summaries, existing, _MEASUREMENT_KEYS)
    snapshot = snapshot.commit(
        append={RUN_SUMMARY: inserts.withColumn("measured_at", measured_at)}
    )
    snapshot.publish(RUN_SUMMARY, namespace=namespace)
    return summaries


def median_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median run time of each report across its variants."""
    return compare_variants(read_table(spark, data_dir, RUN_TIMES))


def sorted_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each measurement's completed runs from fastest to slowest to show their spread."""
    # Keep the raw variant so runs that differ only in its spelling are not treated as duplicates.
    raw_runs = read_table(spark, data_dir, RUN_TIMES).withColumn(
        "spelling", F.col("variant")
    )
    runs = get_run_durations(raw_runs).where("micros IS NOT NULL")
    ranked = with_group_row_number(
        runs, "place", _MEASUREMENT_KEYS, ["micros", "run", "started_at"]
    )
    ms = micros_to_millis(F.col("micros")).alias("ms")
    return ranked.select(*_MEASUREMENT_KEYS, "place", "run", "micros", ms)
