"""Replay the full change feed in order.

A change references a chip by its id *at the time of the change*, and rekeys and deletes let ids
transfer between chips. The replay therefore resolves those few transfers first and uses them to
map every other change to a stored chip. The rest needs no sequential processing: it is
last-write-wins per column.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.operators.cascades import moved
from chipledger.operators.handovers import IdTransfers
from chipledger.operators.id_sets import filter_by_ids
from chipledger.operators.updates import KeyedUpdate
from chipledger.plans.changes import feed
from chipledger.plans.ids import id_note
from chipledger.plans.implants import full_outer_join_pets_and_chips
from chipledger.schema import CHIPS, PETS, REGISTRY_CHANGES
from chipledger.sources.edits import build_table_edit
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Rewrite, Snapshot
from chipledger.sources.tables import Table, fingerprint, read_verified

# Full change rows from each replay, retained for reprocessing when a change arrives late.
# Like the feed, this table may contain duplicates.
REPLAYED_CHANGES = Table("replayed_changes", REGISTRY_CHANGES.schema)
# One entry per replay: [base version, committed version, highest change id].
_REPLAYS_KEY = "replays"


def resolve_chip_id_transfers(chips: DataFrame, changes: DataFrame) -> IdTransfers:
    """Resolve the feed's rekeys and deletes into chip id transfers."""
    deletes = changes.where(
        (F.col("op") == feed.DELETE_CHIP) & F.col("chip_id").isNotNull()
    )
    id_changes = feed.get_valid_rekeys(changes).unionByName(
        deletes.select("change_id", "chip_id").distinct(), allowMissingColumns=True
    )
    referenced_ids = id_changes.select(F.explode(F.array("chip_id", "new_chip_id")))
    return IdTransfers.decide(
        filter_by_ids(chips, "id", referenced_ids),
        id_changes.toDF("request", "old_id", "new_id"),
    )


def _replay_changes(
    base: Snapshot, changes: DataFrame, transfers: IdTransfers, as_of: date
) -> dict[Table, Rewrite]:
    """Build the chip and pet rewrites for the changes, preserving any newer values in `base`."""

    def build_rewrite(
        table: Table, chip_id_column: str, update: KeyedUpdate, updates: DataFrame
    ) -> Rewrite:
        stored = base.read_keyed(table)
        id_changes = moved(
            stored.withColumn("row", F.col("id")),
            chip_id_column,
            transfers.destinations,
        )
        id_changes = stage(
            id_changes.selectExpr(
                "row AS id", f"{chip_id_column} AS new_id", "true AS moves"
            )
        )
        ids = id_changes.select("id").union(update.accepted(updates).select(update.key))
        affected_rows = filter_by_ids(stored, "id", ids).join(id_changes, "id", "left")
        patched = update.merge(affected_rows, update.patches(updates), "left")
        relinked = patched.withColumn(
            chip_id_column, F.expr(f"if(moves, new_id, {chip_id_column})")
        )
        return build_table_edit(base, table, relinked.where("applied OR moves")).rewrite

    chip_update = feed.build_full_chip_update()
    required_columns = ("chip_id", "change_id", "op", "new_text", "new_date", "stamp")
    updates = chip_update.accepted(feed.with_note_stamps(changes)).select(
        *required_columns
    )
    updates = transfers.to_stored_ids(updates, "chip_id", "change_id")
    return {
        CHIPS: build_rewrite(CHIPS, "id", chip_update, updates),
        PETS: build_rewrite(PETS, "chip_id", feed.build_pet_update(as_of), changes),
    }


def _rewind_replays(
    state: Snapshot, change_id: int
) -> tuple[Snapshot, list[list[int]]]:
    """Return the snapshot from before the replays that passed `change_id`, and its replay history.

    The rollback stops early if it would undo another job's writes to the chips or pets.
    """

    def fingerprint_tables(snapshot: Snapshot) -> list[str]:
        return fingerprint(snapshot.folders_of(CHIPS), snapshot.folders_of(PETS))

    base, replays = state, list(state.progress.get(_REPLAYS_KEY, []))
    while replays and replays[-1][2] > change_id:
        before, after = (
            Snapshot.open(state.spark, state.root, v) for v in replays[-1][:2]
        )
        if fingerprint_tables(after) != fingerprint_tables(base):
            break
        base, replays = before, replays[:-1]
    return base, replays


def commit_replay(state: Snapshot, changes: DataFrame, as_of: date) -> Snapshot:
    """Commit pending changes, reapplying any replayed changes that should follow a late arrival."""
    update_ops = [*feed.build_full_chip_update().ops, *feed.build_pet_update(as_of).ops]
    new_changes = feed.get_pending_changes(
        state, changes, feed.REKEY_CHIP, feed.DELETE_CHIP, *update_ops
    )
    min_change_id, max_change_id = new_changes.agg(
        F.min("change_id"), F.max("change_id")
    ).first()
    if min_change_id is None:
        return state
    base, replays = _rewind_replays(state, min_change_id)
    rolled_back = state.read(
        REPLAYED_CHANGES, slice(len(base.folders_of(REPLAYED_CHANGES)), None)
    )
    pending = rolled_back.unionByName(new_changes)
    transfers = resolve_chip_id_transfers(base.read_keyed(CHIPS), pending)
    max_change_id = max(
        [max_change_id, *(replay[2] for replay in state.progress.get(_REPLAYS_KEY, []))]
    )
    return state.commit(
        replace=_replay_changes(base, pending, transfers, as_of),
        append={REPLAYED_CHANGES: new_changes, feed.PROCESSED_CHANGES: new_changes},
        progress={
            _REPLAYS_KEY: [*replays, [base.version, state.version + 1, max_change_id]],
            **id_note(state, CHIPS, transfers.events),
        },
    )


def replay_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Apply the full change feed to chips and pets, including rekeys and deletes.

    Each run picks up only changes that no job has processed for this registry. A late-arriving
    change rolls the replay back to the version before its position in the feed. If another job has
    since modified the tables, the replay starts from that version instead and preserves values set
    by newer changes.
    """
    state = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
    state = commit_replay(
        state, read_verified(spark, data_dir, REGISTRY_CHANGES), as_of
    )
    joined = full_outer_join_pets_and_chips(state.read(PETS), state.read(CHIPS))
    return joined.drop("pet_deleted", "species", "chip_deleted")
