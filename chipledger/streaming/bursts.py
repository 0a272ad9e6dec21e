"""Sessionize each chip's lock failures into bursts of attempts starting at most a minute apart.

Spark's session windows need a watermark, which would drop late rows, and sort all of a chip's
rows in one task. Instead, failures are stored in a table, and each micro-batch recomputes only
the bursts that its rows could affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipledger.functions.dates import epoch_micros
from chipledger.operators.grouping import skew_join, with_group_aggregates
from chipledger.plans.audit import log
from chipledger.schema import BIGINT, INT, TAG_ATTEMPTS, TIMESTAMP
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, columns, read_stream
from chipledger.streaming.increments import KeyedTable, process_available_batches

_GAP_MICROS = 60_000_000

LOCK_FAILURES = Table(
    "lock_failures",
    columns(
        attempt_id=BIGINT,
        call_id=BIGINT,
        chip_id=BIGINT,
        started_at=TIMESTAMP,
        error_code=INT,
    ),
)
# A burst merged into an earlier one leaves a tombstone: its key, with all other columns null.
BURSTS = KeyedTable(
    Table(
        "contention_bursts",
        columns(
            chip_id=BIGINT,
            first_at=TIMESTAMP,
            last_at=TIMESTAMP,
            failures=BIGINT,
            deadlocks=BIGINT,
            calls=BIGINT,
        ),
    ),
    keys=["chip_id", "first_at"],
)


def _burst_deadline(timestamp: Column) -> Column:
    """Return the latest time at which an attempt still extends a burst ending at `timestamp`."""
    return F.timestamp_add("MICROSECOND", F.lit(_GAP_MICROS), timestamp)


def find_bursts(failures: DataFrame) -> DataFrame:
    """Group already deduplicated failures into bursts.

    Failures within one clock minute always belong to the same burst, so only a chip's one-minute
    buckets are sorted. Their number is bounded by the time range, even for a hot key.
    """

    def with_burst_start(minute_buckets: DataFrame) -> DataFrame:
        chip_window = Window.partitionBy("chip_id").orderBy("minute")
        is_within_gap = F.col("earliest") <= _burst_deadline(
            F.lag("latest").over(chip_window)
        )
        burst_start = F.when(
            ~F.coalesce(is_within_gap, F.lit(False)), F.col("earliest")
        )
        return minute_buckets.withColumn("first_at", burst_start).withColumn(
            "first_at", F.max("first_at").over(chip_window)
        )

    micros = epoch_micros(F.col("started_at"))
    return (
        with_group_aggregates(
            failures.withColumn("minute", micros - F.pmod(micros, F.lit(_GAP_MICROS))),
            ["chip_id", "minute"],
            {"earliest": F.min("started_at"), "latest": F.max("started_at")},
            spread_by=["attempt_id"],
            refine=with_burst_start,
        )
        .groupBy("chip_id", "first_at")
        .agg(
            F.max("started_at").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("error_code") == log.DEADLOCK).alias("deadlocks"),
            F.count_distinct("call_id").alias("calls"),
        )
    )


def compute_burst_updates(
    bursts: DataFrame, stored_failures: DataFrame, new_failures: DataFrame
) -> DataFrame:
    """Return the `BURSTS` rows to upsert when `new_failures` are added to `stored_failures`."""
    earliest_new_times = stage(
        new_failures.groupBy("chip_id").agg(F.min("started_at").alias("news_from"))
    )
    affected_bursts = stage(
        skew_join(bursts, earliest_new_times, ["chip_id"], ["first_at"])
        .where(_burst_deadline(F.col("last_at")) >= F.col("news_from"))
        .select(BURSTS.keys)
    )
    cutoffs = stage(
        affected_bursts.groupBy("chip_id").agg(F.min("first_at").alias("horizon"))
    )
    candidate_failures = skew_join(
        stored_failures, cutoffs, ["chip_id"], ["attempt_id"]
    )
    recomputed_bursts = find_bursts(
        candidate_failures.where("started_at >= horizon")
        .drop("horizon")
        .unionByName(new_failures)
    )
    return recomputed_bursts.join(affected_bursts, BURSTS.keys, "full")


def _add_failures(state: Snapshot, failures: DataFrame) -> dict[Table, DataFrame]:
    new_failures = checkpoint_rows(state.unrecorded(failures, LOCK_FAILURES).distinct())
    if state.folders_of(LOCK_FAILURES):
        bursts = compute_burst_updates(
            _filter_live_bursts(BURSTS.read(state)),
            state.read(LOCK_FAILURES),
            new_failures,
        )
    else:
        bursts = find_bursts(new_failures)
    return {**BURSTS.upsert(state, bursts), LOCK_FAILURES: new_failures}


def _filter_live_bursts(bursts: DataFrame) -> DataFrame:
    return bursts.where(F.col("failures").isNotNull())


def stream_contention_bursts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Incrementally group each chip's lock failures into bursts. Late rows may merge two bursts."""
    failures = (
        read_stream(spark, data_dir, TAG_ATTEMPTS, files_per_increment)
        .where(log.is_lock_error(F.col("error_code")) & F.col("chip_id").isNotNull())
        .select(LOCK_FAILURES.columns)
    )
    return _filter_live_bursts(
        process_available_batches(
            Snapshot.open(spark, target), BURSTS, failures, _add_failures
        )
    )
