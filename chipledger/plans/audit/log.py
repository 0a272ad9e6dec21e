"""Write and read the audit log. Each attempt logs a start row and usually an outcome row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import truncate_to_seconds
from chipledger.operators.id_sets import deduplicate_rows
from chipledger.operators.ordering import with_new_ids
from chipledger.schema import AUDIT_LOG, INT, TAG_ATTEMPTS
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    define_processed_keys_table,
    read_table,
    read_verified,
)

# The two retryable error codes, and the maximum number of attempts per call.
DEADLOCK = 1213
LOCK_TIMEOUT = 1205
MAX_ATTEMPTS = 3

# Fixed message and detail strings for log rows.
STARTED = "BEGIN"
SUCCEEDED = "OK"
CHIP_PREFIX = "chip="
_COMMIT_DETAIL = "commit"
_ERROR_DETAILS = {DEADLOCK: "deadlock", LOCK_TIMEOUT: "lock_wait_timeout"}

LOGGED_ATTEMPTS = define_processed_keys_table("logged_attempts", "attempt_id")


def is_lock_error(error_code: Column) -> Column:
    """Return whether an attempt failed with a retryable lock error."""
    return error_code.isin(DEADLOCK, LOCK_TIMEOUT)


def log_rows(attempts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Build the rows to append to `audit_log`. `attempts` must already be deduplicated.

    A non-retryable error aborts its call immediately, so it produces no outcome row.
    """

    def build_entry(
        step: int, error_code: Column, message: Column, detail: Column, ts_col: str
    ) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            error_code.cast(INT).alias("error_code"),
            message.alias("message"),
            detail.alias("detail"),
            truncate_to_seconds(F.col(ts_col)).alias("ts"),
        )

    error_code = F.col("error_code")
    chip_detail = F.concat(F.lit(CHIP_PREFIX), F.col("chip_id").cast("string"))
    message = F.when(error_code.isNull(), SUCCEEDED).otherwise(F.col("error_message"))
    detail = F.coalesce(
        F.when(error_code.isNull(), _COMMIT_DETAIL),
        *(F.when(error_code == code, text) for code, text in _ERROR_DETAILS.items()),
    )
    entries = F.array(
        build_entry(1, F.lit(None), F.lit(STARTED), chip_detail, "started_at"),
        build_entry(2, error_code, message, detail, "ended_at"),
    )
    rows = attempts.select("attempt_id", "label", "attempt", F.inline(entries))
    rows = rows.where(error_code.isNull() | is_lock_error(error_code))
    return AUDIT_LOG.conform(with_new_ids(rows, audit_log, ["attempt_id", "step"]))


def build_log_appends(
    snapshot: Snapshot, attempts: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows to append per table so that each attempt is logged exactly once."""
    unlogged = snapshot.unrecorded(attempts, LOGGED_ATTEMPTS)
    return {
        AUDIT_LOG: log_rows(
            deduplicate_rows(unlogged, "attempt_id"), snapshot.read(AUDIT_LOG)
        ),
        LOGGED_ATTEMPTS: unlogged,
    }


def audit_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append start and outcome rows for the tagging attempts to the log, and return those rows."""
    snapshot = Snapshot.open(spark, target).start_from(data_dir, AUDIT_LOG)
    snapshot = snapshot.commit(
        append=build_log_appends(snapshot, read_verified(spark, data_dir, TAG_ATTEMPTS))
    )
    return snapshot.read(AUDIT_LOG, writes=slice(-1, None))


def latest_audit_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest audit log rows by id, since timestamps can be out of order."""
    return read_table(spark, data_dir, AUDIT_LOG).orderBy(F.desc("id")).limit(count)
