"""Streaming jobs for chip intake and chip change data capture (CDC)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chipledger.defaults import AS_OF
from chipledger.operators.keys import clashing_values, with_unique_value
from chipledger.operators.rules import Rule, breaches
from chipledger.operators.updates import set_by
from chipledger.plans.changes import feed
from chipledger.plans.validation.rows import with_defaults
from chipledger.schema import (
    BIGINT,
    BOOLEAN,
    VIOLATIONS_TYPE,
    CHIP_INTAKE,
    CHIPS,
    REGISTRY_CHANGES,
    STRING,
)
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    columns,
    define_append_only_table,
    define_processed_keys_table,
    read_stream,
)
from chipledger.streaming.increments import (
    KeyedTable,
    process_available_batches,
    read_static_table,
)

_INTAKE_ROW_SCHEMA = StructType(
    [CHIP_INTAKE.schema[name] for name in ("row_id", *CHIPS.value_columns)]
)

NEW_CHIPS = KeyedTable(
    Table(
        "new_chips",
        columns(plain_code=STRING, first_offer=_INTAKE_ROW_SCHEMA, offers=BIGINT),
    ),
    keys=["plain_code"],
)
NEW_CHIPS_QUARANTINE = define_append_only_table(
    "new_chips_quarantine", CHIP_INTAKE.schema
).extended(breaches=VIOLATIONS_TYPE)
_PROCESSED_INTAKE_ROWS = define_processed_keys_table("new_chips_seen_rows", "row_id")

# Each value tracks the change that set it, so a late-arriving older change cannot overwrite it.
CURRENT_CHIPS = KeyedTable(
    Table("current_chips", CHIPS.marked.schema).extended(removed=BOOLEAN), keys=["id"]
)


def validate_intake_rows(
    intake_df: DataFrame, chips: DataFrame, as_of: date
) -> DataFrame:
    """Apply defaults, deduplicate, and list rule violations, including already stored codes."""
    df = with_defaults(intake_df, CHIPS)
    rules = [*CHIPS.rules, Rule("unique", "code", "in_stored")]
    return (
        with_unique_value(df.distinct(), "code")
        .join(clashing_values(df, chips, "code").where("in_stored"), "value", "left")
        .select(*df.columns, F.col("value").alias("plain_code"), "in_stored")
        .withColumn("breaches", breaches(rules, as_of))
    )


def compute_chip_updates(current_chips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updated `CURRENT_CHIPS` row for each chip referenced in `changes`."""
    update = feed.build_chip_update(*feed.CHIP_ASSIGNMENTS)
    deletes = (
        changes.where(F.col("op") == feed.DELETE_CHIP)
        .select(F.col("chip_id").alias("id"), F.lit(True).alias("is_deleted"))
        .distinct()
    )
    # Stage the patches so Spark knows their size and can join a small batch without a table shuffle.
    patches = stage(update.patches(changes).join(deletes, "id", "full"))
    return update.merge(current_chips, patches).withColumn(
        "removed", F.coalesce("is_deleted", "removed")
    )


def stream_chip_intake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    files_per_increment: int | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Validate each incoming intake row independently and maintain a table of valid new codes.

    Each code has its first intake row and a row count. Invalid rows go to `NEW_CHIPS_QUARANTINE`.
    Existing chips are read from `registry` if given, otherwise from `data_dir`.
    """

    def process_intake_batch(
        state: Snapshot, batch_df: DataFrame
    ) -> dict[Table, DataFrame]:
        unprocessed_df = state.unrecorded(batch_df, _PROCESSED_INTAKE_ROWS)
        chips = read_static_table(state.spark, registry or data_dir, CHIPS)
        validated_df = checkpoint_rows(
            validate_intake_rows(unprocessed_df, chips, as_of)
        )
        is_valid = F.size("breaches") == 0
        valid_df = validated_df.where(is_valid).select(
            "plain_code",
            F.struct(*_INTAKE_ROW_SCHEMA.names).alias("first_offer"),
            F.lit(1).alias("offers"),
        )
        return {
            **NEW_CHIPS.merge(state, valid_df, {"first_offer": F.min, "offers": F.sum}),
            NEW_CHIPS_QUARANTINE: validated_df.where(~is_valid),
            _PROCESSED_INTAKE_ROWS: validated_df,
        }

    intake_stream = read_stream(spark, data_dir, CHIP_INTAKE, files_per_increment)
    new_chips = process_available_batches(
        Snapshot.open(spark, target), NEW_CHIPS, intake_stream, process_intake_batch
    )
    return new_chips.select("first_offer.*", "offers")


def stream_chip_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Apply the change feed to a replica of the chip table, handling late and duplicate changes.

    Deleted chips remain in the replica as tombstones, so later updates cannot restore them.
    """

    def merge_changes(state: Snapshot, changes: DataFrame) -> dict[Table, DataFrame]:
        return CURRENT_CHIPS.upsert(
            state, compute_chip_updates(CURRENT_CHIPS.read(state), changes)
        )

    changes = read_stream(spark, data_dir, REGISTRY_CHANGES, files_per_increment)
    state = Snapshot.open(spark, target).start_as_copies(
        data_dir, {CURRENT_CHIPS.table: CHIPS}
    )
    return (
        process_available_batches(state, CURRENT_CHIPS, changes, merge_changes)
        .where(F.col("removed").isNull())
        .select(
            *CHIPS.columns,
            F.greatest(*map(set_by, CHIPS.updatable)).alias("last_change_id")
        )
    )
