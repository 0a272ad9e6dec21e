"""Update a registry from all of its feeds in a single run."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chipledger import schema
from chipledger.defaults import AS_OF
from chipledger.plans.audit.tagging import commit_tags
from chipledger.plans.changes.links import commit_link_changes
from chipledger.plans.changes.replay import commit_replay
from chipledger.plans.ids import highest_id_ever, id_note
from chipledger.plans.implants import full_outer_join_pets_and_chips
from chipledger.plans.loading.batches import insert_batches
from chipledger.schema import CHIPS, PETS
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_verified

log = logging.getLogger(__name__)

_INTAKE_TARGETS = {schema.CHIP_INTAKE: CHIPS, schema.PET_INTAKE: PETS}
_FEEDS = (
    schema.REGISTRY_CHANGES,
    *_INTAKE_TARGETS,
    schema.LINK_CHANGES,
    schema.TAG_ATTEMPTS,
)


def commit_feeds(state: Snapshot, data_dir: str, as_of: date) -> Snapshot:
    """Validate all feeds in `data_dir`, then commit each one and return the final snapshot."""
    feeds = {feed: read_verified(state.spark, data_dir, feed) for feed in _FEEDS}
    state = state.start_from(data_dir, CHIPS, PETS, schema.AUDIT_LOG)

    state = commit_replay(state, feeds[schema.REGISTRY_CHANGES], as_of)
    for intake, table in _INTAKE_TARGETS.items():
        last_id = highest_id_ever(state, table)
        state = insert_batches(state, feeds[intake], intake, table, as_of, last_id)
    state, _ = commit_link_changes(state, feeds[schema.LINK_CHANGES])
    state = commit_tags(state, feeds[schema.TAG_ATTEMPTS])

    log.info("%s is up to date with the feeds in %s", state.root, data_dir)
    return state.commit(progress=id_note(state, CHIPS) | id_note(state, PETS))


def update_registry_from_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Ingest all pending feeds and return all pets and chips in the updated registry.

    The stages are: replay the changes, insert incoming chips and then incoming pets, update the
    links, and tag the notes. New ids continue from each table's id high-water mark.

    Each stage is a single commit that also records the feed rows it processed. Chips and pets
    therefore stay consistent if interrupted, and a restart or later run processes only pending rows.
    """
    state = commit_feeds(Snapshot.open(spark, target), data_dir, as_of)
    return full_outer_join_pets_and_chips(state.read(PETS), state.read(CHIPS))
