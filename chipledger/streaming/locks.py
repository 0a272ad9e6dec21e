"""Streaming jobs that monitor tagging calls for lock errors, retries and outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import micros_between
from chipledger.plans.audit import log
from chipledger.schema import AUDIT_LOG, BIGINT, INT, TAG_ATTEMPTS, TIMESTAMP
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    columns,
    define_processed_keys_table,
    read_stream,
)
from chipledger.streaming.increments import KeyedTable, process_available_batches

LOCK_WINDOWS = KeyedTable(
    Table(
        "lock_error_windows",
        columns(
            window_start=TIMESTAMP,
            log_rows=BIGINT,
            starts=BIGINT,
            commits=BIGINT,
            deadlocks=BIGINT,
            timeouts=BIGINT,
        ),
    ),
    keys=["window_start"],
)

# Field order matters: `max` over this struct must return a call's last attempt.
_ATTEMPT_SCHEMA = columns(
    attempt=INT, attempt_id=BIGINT, chip_id=BIGINT, error_code=INT
)
CALLS = KeyedTable(
    Table(
        "calls",
        columns(
            call_id=BIGINT,
            attempts=BIGINT,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            last=_ATTEMPT_SCHEMA,
        ),
    ),
    keys=["call_id"],
)
_PROCESSED_ATTEMPTS = define_processed_keys_table("calls_seen_attempts", "attempt_id")


def stream_lock_error_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Count audit log deadlocks and timeouts in one-hour windows that slide every 15 minutes.

    The streaming state grows by one small row per 15 minutes, regardless of log volume.
    """
    message = F.col("message")
    error_code = F.col("error_code")
    windows = (
        read_stream(spark, data_dir, AUDIT_LOG, files_per_increment)
        .groupBy(F.window("ts", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(message == log.STARTED).alias("starts"),
            F.count_if(message == log.SUCCEEDED).alias("commits"),
            F.count_if(error_code == log.DEADLOCK).alias("deadlocks"),
            F.count_if(error_code == log.LOCK_TIMEOUT).alias("timeouts"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    failures = F.col("deadlocks") + F.col("timeouts")
    return process_available_batches(
        Snapshot.open(spark, target), LOCK_WINDOWS, windows
    ).withColumn("failure_rate", F.try_divide(failures, failures + F.col("commits")))


def _add_attempts(state: Snapshot, attempts: DataFrame) -> dict[Table, DataFrame]:
    new_attempts = state.unrecorded(attempts, _PROCESSED_ATTEMPTS)
    call_updates = new_attempts.distinct().withColumns(
        {"attempts": F.lit(1), "last": F.struct(*_ATTEMPT_SCHEMA.names)}
    )
    agg_funcs = {
        "attempts": F.sum,
        "started_at": F.min,
        "ended_at": F.max,
        "last": F.max,
    }
    return {
        **CALLS.merge(state, call_updates, agg_funcs),
        _PROCESSED_ATTEMPTS: new_attempts,
    }


def stream_call_outcomes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Track the latest outcome of each tagging call across its retries."""
    attempts = read_stream(spark, data_dir, TAG_ATTEMPTS, files_per_increment)
    calls = process_available_batches(
        Snapshot.open(spark, target),
        CALLS,
        attempts.drop("label", "error_message"),
        _add_attempts,
    )
    error_code = F.col("last.error_code")
    outcome = (
        F.when(error_code.isNull(), "committed")
        .when(~log.is_lock_error(error_code), "aborted")
        .when(F.col("last.attempt") >= log.MAX_ATTEMPTS, "gave_up")
        .otherwise("retrying")
    )
    return calls.select(
        "call_id",
        "last.chip_id",
        "attempts",
        micros_between(F.col("started_at"), F.col("ended_at")).alias("elapsed_us"),
        outcome.alias("outcome"),
    )
