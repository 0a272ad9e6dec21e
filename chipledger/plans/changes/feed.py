"""Definitions and helpers for change feed operations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.functions.dates import format_timestamp
from chipledger.operators.updates import Assignment, KeyedUpdate
from chipledger.schema import CHIPS, PETS
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import define_processed_keys_table

SET_SITE = Assignment("set_site", "site", "new_text")
SET_NOTES = Assignment("set_notes", "notes", "new_text")
SET_IMPLANTED_ON = Assignment("set_implanted_on", "implanted_on", "new_date")
STAMP_NOTES = Assignment("stamp_notes", "notes", "stamp")
CHIP_ASSIGNMENTS = (SET_SITE, SET_NOTES, SET_IMPLANTED_ON)

PET_ASSIGNMENTS = (
    Assignment("set_name", "name", "new_text"),
    Assignment("set_breed", "breed", "new_text"),
    Assignment("set_owner", "owner", "new_text"),
    Assignment("set_born_on", "born_on", "new_date"),
)

REKEY_CHIP = "rekey_chip"
DELETE_CHIP = "delete_chip"
DELETE_SPECIES = "delete_species"

# Changes that any job has already applied or rejected. No job reprocesses them.
PROCESSED_CHANGES = define_processed_keys_table("handled_changes", "change_id")


def get_pending_changes(state: Snapshot, changes: DataFrame, *ops: str) -> DataFrame:
    """Return the feed rows for the given operations that are not in `PROCESSED_CHANGES`."""
    return state.unrecorded(changes.where(F.col("op").isin(*ops)), PROCESSED_CHANGES)


def build_chip_update(*assignments: Assignment) -> KeyedUpdate:
    """Build a keyed update from the given chip assignments and the table's update rules."""
    return KeyedUpdate("chip_id", assignments, CHIPS.rules)


def build_full_chip_update() -> KeyedUpdate:
    """Build a keyed update with all chip assignments. The feed needs `with_note_stamps` first."""
    return build_chip_update(*CHIP_ASSIGNMENTS, STAMP_NOTES)


def build_pet_update(as_of: date) -> KeyedUpdate:
    """Build a keyed update from all pet assignments and the table's update rules."""
    return KeyedUpdate("pet_id", PET_ASSIGNMENTS, PETS.rules, as_of)


def with_note_stamps(changes: DataFrame) -> DataFrame:
    """Add the `stamp` column for `STAMP_NOTES`: label plus timestamp, or null without a label."""
    stamp = F.concat("new_text", F.lit(" "), format_timestamp(F.col("changed_at")))
    return changes.withColumn("stamp", F.when(F.col("op") == STAMP_NOTES.op, stamp))


def get_valid_rekeys(changes: DataFrame) -> DataFrame:
    """Return deduplicated rekeys whose new id is non-negative and differs from the old id."""
    new_id = F.col("new_chip_id")
    return (
        changes.where(
            (F.col("op") == REKEY_CHIP) & (new_id >= 0) & (new_id != F.col("chip_id"))
        )
        .select("change_id", "chip_id", "new_chip_id")
        .distinct()
    )
