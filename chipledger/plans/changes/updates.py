"""Keyed updates of chips and pets. The latest valid change is applied per row and column.

This also holds across runs and jobs, because the registry tracks which change set each value.
Only files that contain an updated row are rewritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.operators.grouping import union_with_labels
from chipledger.operators.id_sets import filter_by_ids
from chipledger.operators.updates import KeyedUpdate
from chipledger.plans.changes import feed
from chipledger.schema import BIGINT, CHIPS, PETS, REGISTRY_CHANGES, STRING
from chipledger.sources.edits import build_table_edit
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    columns,
    define_append_only_table,
    read_table,
    read_verified,
)

_REJECTION_SCHEMA = columns(
    change_id=BIGINT, id=BIGINT, column_name=STRING, rule=STRING, bad_value=STRING
)


def get_rejections_table(table: Table) -> Table:
    """Return the table that stores rejected changes to `table` and the rule each one violated."""
    return define_append_only_table(f"{table.name}_refused_changes", _REJECTION_SCHEMA)


def commit_update(
    state: Snapshot, table: Table, update: KeyedUpdate, changes: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Commit pending updates; return the snapshot and the table with `applied`/`changed` flags."""
    pending = feed.get_pending_changes(state, changes, *update.ops)
    affected_rows = filter_by_ids(
        state.read_keyed(table), "id", pending.select(update.key)
    )
    rewrite, updated = build_table_edit(
        state,
        table,
        update.merge(affected_rows, update.patches(pending)).where("applied"),
    )
    appends = {
        feed.PROCESSED_CHANGES: pending,
        get_rejections_table(table): update.refused(pending),
    }
    state = state.commit({table: rewrite}, append=appends)
    flags = ["applied", "changed"]
    flagged = state.read(table).join(updated.select("id", *flags), "id", "left")
    return state, flagged.fillna(False, flags)


def find_invalid_latest_updates(
    stored: DataFrame, update: KeyedUpdate, changes: DataFrame
) -> DataFrame:
    """Return the latest update for each stored row and column if it violates a rule."""
    return (
        update.verdicts(changes)
        .groupBy("id", "column_name")
        .agg(F.max(F.struct("change_id", "rule", "bad_value")).alias("last"))
        .select("id", "column_name", "last.*")
        .where(F.col("rule").isNotNull())
        .join(stored.select("id"), "id")
    )


def update_chips_by_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge updates of site, notes and implant date into the chip table."""
    state = Snapshot.open(spark, target).start_from(data_dir, CHIPS)
    changes = read_verified(spark, data_dir, REGISTRY_CHANGES)
    _, chips = commit_update(
        state, CHIPS, feed.build_chip_update(*feed.CHIP_ASSIGNMENTS), changes
    )
    return chips.drop("applied")


def update_pets_by_key(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Merge updates of name, breed, owner and birth date into the pet table."""
    state = Snapshot.open(spark, target).start_from(data_dir, PETS)
    changes = read_verified(spark, data_dir, REGISTRY_CHANGES)
    _, pets = commit_update(state, PETS, feed.build_pet_update(as_of), changes)
    return pets.drop("applied")


def stamp_notes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the notes of the targeted chips with a label and the change timestamp."""
    state = Snapshot.open(spark, target).start_from(data_dir, CHIPS)
    changes = feed.with_note_stamps(read_verified(spark, data_dir, REGISTRY_CHANGES))
    _, chips = commit_update(
        state, CHIPS, feed.build_chip_update(feed.STAMP_NOTES), changes
    )
    return chips.selectExpr("id", "notes", "applied AS stamped")


def check_update(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report stored rows that would violate a rule if all updates were applied unvalidated."""
    changes = read_table(spark, data_dir, REGISTRY_CHANGES)
    updates = {
        PETS: feed.build_pet_update(as_of),
        CHIPS: feed.build_chip_update(feed.SET_SITE, feed.SET_NOTES),
    }
    violations = {
        table.name: find_invalid_latest_updates(
            read_table(spark, data_dir, table), update, changes
        )
        for table, update in updates.items()
    }
    return union_with_labels(violations, "table_name")
