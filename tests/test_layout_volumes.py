"""Tests that an update and a clustered layout rebuild shuffle few rows and keep data skipping."""

from chipledger.plans.changes import feed
from chipledger.plans.changes.updates import commit_update
from chipledger.plans.loading import layouts
from chipledger.schema import CHIPS, PETS, REGISTRY_CHANGES
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_table
from tests.rows import change, chip
from tests.support import get_scan_metrics
from tests.volumes import max_shuffle_read_rows

ROWS = 150_000


def test_update_and_layout_rebuild_avoid_full_table_shuffle(
    spark, data_of, target, as_on_a_cluster
):
    updated_ids = range(0, ROWS, 50)
    data_dir = data_of(
        chips=[chip(id_, site=f"Site {id_ % 7}") for id_ in range(ROWS)],
        registry_changes=[
            change(id_, "set_site", chip_id=id_, new_text="B") for id_ in updated_ids
        ],
    )
    changes_df = read_table(spark, data_dir, REGISTRY_CHANGES)

    def update_and_rebuild_layout():
        snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
        commit_update(
            snapshot, CHIPS, feed.build_chip_update(feed.SET_SITE), changes_df
        )
        layouts.write_clustered(spark, target, target)

    assert max_shuffle_read_rows(spark, update_and_rebuild_layout) < ROWS / 4
    snapshot = Snapshot.open(spark, target)
    layout = layouts.CHIPS_BY_SITE
    assert sorted(row.id for row in layout.search(snapshot, "b").collect()) == list(
        updated_ids
    )
    assert (
        0
        < get_scan_metrics(layout.search(snapshot, "site 3"), layout.table)["rows"]
        < ROWS / 3
    )
