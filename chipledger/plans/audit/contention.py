"""Report deadlocks and lock timeouts per chip from the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.ordering import SortedGroups
from chipledger.plans.audit import log
from chipledger.schema import AUDIT_LOG
from chipledger.sources.tables import read_table

# Eighteen digits always fit in a bigint.
_CHIP_DETAIL_PATTERN = rf"\A{log.CHIP_PREFIX}([0-9]{{1,18}})\z"


def logged_attempts(audit_log: DataFrame) -> DataFrame:
    """Return `chip_id`, `attempt`, `answered` (has an outcome) and `error_code` per start row.

    Outcome rows have no chip id. The outcome of a start is the next row with the same label and
    attempt number, unless that row is another start.
    """
    chip_id = F.regexp_extract("detail", _CHIP_DETAIL_PATTERN, 1).try_cast("bigint")
    entries = audit_log.select(
        *("id", "label", "attempt", "error_code"),
        F.col("message").eqNullSafe(log.STARTED).alias("is_start"),
        chip_id.alias("chip_id"),
    )
    outcome = F.when(~F.col("following.is_start"), F.col("following"))
    return (
        SortedGroups.of(entries, ["label", "attempt"], ["id"])
        .with_next("following", F.struct("is_start", "error_code"))
        .where(F.col("is_start"))
        .rows()
        .select(
            "chip_id",
            "attempt",
            outcome.isNotNull().alias("answered"),
            outcome["error_code"].alias("error_code"),
        )
    )


def audit_contention_by_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the audit log's start rows to their outcomes, and count the outcomes per chip."""
    error_code = F.col("error_code")
    has_outcome = F.col("answered")
    retries_exhausted = log.is_lock_error(error_code) & (
        F.col("attempt") >= log.MAX_ATTEMPTS
    )
    return (
        logged_attempts(read_table(spark, data_dir, AUDIT_LOG))
        .groupBy("chip_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_outcome & error_code.isNull()).alias("commits"),
            F.count_if(error_code == log.DEADLOCK).alias("deadlocks"),
            F.count_if(error_code == log.LOCK_TIMEOUT).alias("timeouts"),
            F.count_if(~has_outcome).alias("unanswered"),
            F.count_if(retries_exhausted).alias("gave_up"),
        )
    )
