"""Tests that inserts, link changes and tags shuffle only the affected rows, not whole tables."""

import pytest

from chipledger.plans.audit.tagging import commit_tags
from chipledger.plans.changes.links import commit_link_changes
from chipledger.plans.implants import full_outer_join_pets_and_chips
from chipledger.plans.loading.batches import insert_batches
from chipledger.schema import CHIPS, LINK_CHANGES, PET_INTAKE, PETS, TAG_ATTEMPTS
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_tables
from tests.rows import TODAY, attempt, link, offered_pet
from tests.support import assert_same_rows, count_shuffled_rows, stored
from tests.volumes import (
    MANY_CHIPS,
    MANY_PETS,
    ROWS,
    SAMPLE_IDS,
    max_shuffle_read_rows,
    update_sample_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_feeds_avoid_full_table_shuffle(spark, data_of, target):
    data_dir = data_of(
        chips=MANY_CHIPS,
        pets=MANY_PETS,
        pet_intake=[offered_pet(id_, id_, id_) for id_ in SAMPLE_IDS],
        link_changes=[link(id_, id_, None) for id_ in SAMPLE_IDS],
        tag_attempts=[attempt(id_, chip_id=id_) for id_ in SAMPLE_IDS],
    )
    intake_df, links_df, attempts_df = read_tables(
        spark, data_dir, PET_INTAKE, LINK_CHANGES, TAG_ATTEMPTS
    )

    def ingest_feeds():
        snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
        snapshot = insert_batches(snapshot, intake_df, PET_INTAKE, PETS, TODAY, ROWS)
        commit_tags(commit_link_changes(snapshot, links_df)[0], attempts_df)

    assert max_shuffle_read_rows(spark, ingest_feeds) < ROWS / 4
    assert_same_rows(
        stored(spark, target, PETS), update_sample_rows(MANY_PETS, chip_id=None)
    )
    expected_chips = update_sample_rows(MANY_CHIPS, notes="[demo T1] ")
    assert_same_rows(stored(spark, target, CHIPS), expected_chips)


def test_full_outer_join_shuffles_chips_once(spark, data_of):
    data_dir = data_of(chips=MANY_CHIPS[:500], pets=MANY_PETS[:400])
    assert (
        count_shuffled_rows(
            full_outer_join_pets_and_chips(*read_tables(spark, data_dir, PETS, CHIPS)),
            "code",
        )
        == 500
    )
