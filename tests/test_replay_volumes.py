"""Tests that replaying changes shuffles only the affected rows, not the full stored tables."""

from chipledger.plans.changes.replay import commit_replay
from chipledger.schema import CHIPS, PETS, REGISTRY_CHANGES
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_table
from tests.rows import TODAY, change
from tests.support import assert_same_rows, stored
from tests.volumes import (
    MANY_CHIPS,
    MANY_PETS,
    ROWS,
    SAMPLE_IDS,
    max_shuffle_read_rows,
    update_sample_rows,
)


def test_replay_avoids_full_table_shuffle(spark, data_of, as_on_a_cluster):
    changes = [change(id_, "set_owner", pet_id=id_, new_text="B") for id_ in SAMPLE_IDS]
    changes += [change(id_ + 1, "delete_chip", chip_id=id_) for id_ in SAMPLE_IDS]
    data_dir = data_of(chips=MANY_CHIPS, pets=MANY_PETS, registry_changes=changes * 2)
    snapshot = Snapshot.open(spark, None).start_from(data_dir, CHIPS, PETS)
    changes_df = read_table(spark, data_dir, REGISTRY_CHANGES)

    assert (
        max_shuffle_read_rows(spark, lambda: commit_replay(snapshot, changes_df, TODAY))
        < ROWS / 4
    )
    expected_pets = update_sample_rows(MANY_PETS, owner="B", chip_id=None)
    assert_same_rows(stored(spark, snapshot.root, PETS), expected_pets)
    expected_chips = [row for row in MANY_CHIPS if row["id"] not in SAMPLE_IDS]
    assert_same_rows(stored(spark, snapshot.root, CHIPS), expected_chips)
