"""Tests for incremental runs: late-arriving rows, job order, IDs, catalogs, layouts and views."""

import re
from datetime import date
from itertools import permutations

import pytest

from chipledger.plans.changes import cascades, updates
from chipledger.plans.changes.feed import PROCESSED_CHANGES
from chipledger.plans.changes.replay import replay_change_feed
from chipledger.plans.feeds import update_registry_from_feeds
from chipledger.plans.loading import batches, layouts
from chipledger.plans.loading.regenerate import regenerate_tagged_load
from chipledger.plans.reports.ages import implanted_in_age_range
from chipledger.plans.reports.arranged import report_from_layouts, reports_from_layouts
from chipledger.plans.reports.counts import monthly_count_by_site
from chipledger.schema import AUDIT_LOG, BREEDS, CHIPS, PETS, SPECIES
from chipledger.sources import catalog
from chipledger.sources.snapshots import Snapshot
from tests import one_by_one
from tests.rows import (
    attempt,
    make_catalogs,
    change,
    chip,
    link,
    offered_chip,
    offered_pet,
    pet,
    rekey_change,
)
from tests.support import (
    append_rows,
    assert_same_rows,
    plan_of,
    rows_of,
    stored,
    collect_as_dict,
)


def column(spark, target, table, column_name):
    return collect_as_dict(Snapshot.open(spark, target).read(table), "id", column_name)


def set_notes(change_id, text, chip_id=1):
    return change(change_id, "set_notes", chip_id=chip_id, new_text=text)


def test_registry_is_isolated_from_new_input_files(spark, data_of, target):
    data_dir = data_of(chips=[chip(1)], chip_intake=[offered_chip(1, 1, "A")])
    batches.load_chip_batches(spark, data_dir, target)
    append_rows(data_dir, "chips", [chip(2)])
    assert column(spark, target, CHIPS, "code") == {1: "CHIP-OLD-1", 2: "A"}


def test_late_changes_are_replayed_in_feed_order(spark, data_of, target):
    feed = [set_notes(9, "newer"), set_notes(8, "moved", chip_id=3)]
    data_dir = data_of(
        chips=[chip(1), chip(2)], pets=[pet(1), pet(2)], registry_changes=feed
    )
    replay_change_feed(spark, data_dir, target)
    for late_changes in ([set_notes(4, "older")], [rekey_change(5, 2, 3)]):
        append_rows(data_dir, "registry_changes", late_changes)
        result_df = replay_change_feed(
            spark, data_of(registry_changes=late_changes), target
        )
        assert_same_rows(rows_of(result_df), one_by_one.expected_replay_state(data_dir))
    assert column(spark, target, CHIPS, "notes") == {1: "newer", 3: "moved"}


def test_late_changes_preserve_loaded_rows_and_newer_changes(spark, data_of, target):
    feed = [set_notes(9, "newer")]
    intake_rows = [offered_chip(1, 1, "A")]
    data_dir = data_of(chips=[chip(1)], registry_changes=feed, chip_intake=intake_rows)
    replay_change_feed(spark, data_dir, target)
    batches.load_chip_batches(spark, data_dir, target, first_id=50)
    late_changes = [
        set_notes(4, "older"),
        change(5, "set_site", chip_id=1, new_text="late"),
    ]
    append_rows(data_dir, "registry_changes", late_changes)
    replay_change_feed(spark, data_dir, target)
    assert column(spark, target, CHIPS, "notes") == {1: "newer", 50: None}
    assert column(spark, target, CHIPS, "site")[1] == "late"


def test_processed_delete_does_not_remove_new_chip_with_same_id(spark, data_of, target):
    feed = [change(1, "delete_chip", chip_id=2)]
    intake_rows = [offered_chip(1, 1, "A")]
    data_dir = data_of(
        chips=[chip(1), chip(2)], registry_changes=feed, chip_intake=intake_rows
    )
    for job in (
        cascades.delete_set_null,
        batches.load_chip_batches,
        cascades.delete_set_null,
    ):
        job(spark, data_dir, target)
    assert column(spark, target, CHIPS, "code") == {1: "CHIP-OLD-1", 2: "A"}


def test_stale_updates_do_not_overwrite_newer_values(spark, data_of, target):
    feed = [set_notes(5, "first"), change(9, "stamp_notes", chip_id=1, new_text="seen")]
    data_dir = data_of(chips=[chip(1)], registry_changes=feed)
    for job in (
        updates.update_chips_by_key,
        updates.stamp_notes,
        updates.update_chips_by_key,
    ):
        job(spark, data_dir, target)
    updates.update_chips_by_key(
        spark, data_of(registry_changes=[set_notes(7, "late")]), target
    )
    assert column(spark, target, CHIPS, "notes") == {1: "seen 2024-08-20 12:00:00"}
    updates.update_chips_by_key(
        spark, data_of(registry_changes=[set_notes(10, "last")]), target
    )
    updates.stamp_notes(spark, data_dir, target)
    assert column(spark, target, CHIPS, "notes") == {1: "last"}


@pytest.mark.parametrize("replay", [replay_change_feed, update_registry_from_feeds])
def test_replay_skips_processed_deletes_and_preserves_newer_updates(
    spark, data_of, target, replay
):
    feed = [
        change(1, "delete_chip", chip_id=1),
        rekey_change(2, 2, 1),
        set_notes(9, "newer", chip_id=2),
    ]
    data_dir = data_of(
        chips=[chip(1), chip(2)], pets=[pet(1), pet(2)], registry_changes=feed
    )
    for job in (
        updates.update_chips_by_key,
        cascades.delete_set_null,
        cascades.rekey_cascade,
    ):
        job(spark, data_dir, target)
    late_changes = [
        set_notes(4, "older"),
        change(5, "set_site", chip_id=1, new_text="late"),
    ]
    append_rows(data_dir, "registry_changes", late_changes)
    replay(spark, data_dir, target)
    assert stored(spark, target, CHIPS) == [
        chip(2, site="late", notes="newer") | {"id": 1}
    ]
    assert column(spark, target, PETS, "chip_id") == {1: None, 2: 1}


@pytest.mark.parametrize(
    "jobs",
    list(
        permutations(
            [cascades.delete_set_null, cascades.rekey_cascade, replay_change_feed]
        )
    ),
    ids=lambda jobs: "-".join(job.__name__ for job in jobs),
)
def test_changes_are_processed_exactly_once_in_any_job_order(
    spark, data_of, target, jobs
):
    feed = [change(1, "delete_chip", chip_id=1), rekey_change(2, 2, 1)]
    data_dir = data_of(
        chips=[chip(1), chip(2)], pets=[pet(1), pet(2)], registry_changes=feed * 2
    )
    for job in jobs:
        job(spark, data_dir, target)
    # A bulk rekey that runs before the delete is rejected because its new ID is still in use.
    expected_id = 2 if jobs[0] is cascades.rekey_cascade else 1
    assert column(spark, target, CHIPS, "code") == {expected_id: "CHIP-OLD-2"}
    assert column(spark, target, PETS, "chip_id") == {1: None, 2: expected_id}
    assert sorted(
        row["change_id"] for row in stored(spark, target, PROCESSED_CHANGES)
    ) == [1, 2]


def test_replay_leaves_species_deletes_for_delete_cascade(spark, data_of, target):
    feed = [change(1, "delete_species", species_id=1)]
    data_dir = data_of(**make_catalogs(breeds=(1, 1)), registry_changes=feed)
    for job in (replay_change_feed, cascades.delete_cascade):
        job(spark, data_dir, target)
    assert column(spark, target, SPECIES, "name") == {2: "species2"}


def test_load_regeneration_is_idempotent_and_assigns_new_ids(
    spark, data_of, target, stopped_before
):
    chips = [chip(1), chip(2, code="CHIP-LOTE1-7"), chip(3, code="chip-lote1-000001")]
    data_dir = data_of(chips=chips, pets=[pet(1), pet(5, chip_id=2)], **make_catalogs())
    with stopped_before("regenerate"):
        regenerate_tagged_load(spark, data_dir, target)
    assert column(spark, target, PETS, "chip_id") == {1: 1, 5: 2}

    first_run_rows = rows_of(regenerate_tagged_load(spark, data_dir, target))
    assert_same_rows(
        rows_of(regenerate_tagged_load(spark, data_dir, target)), first_run_rows
    )
    assert column(spark, target, PETS, "chip_id") == {1: 1, 6: 4, 7: 5}
    expected_codes = {1: "CHIP-OLD-1", 4: "CHIP-LOTE1-000001", 5: "CHIP-LOTE1-000002"}
    assert column(spark, target, CHIPS, "code") == expected_codes


def test_update_from_all_feeds_matches_sequential_reference(spark, any_dir):
    result_df = update_registry_from_feeds(spark, any_dir)
    assert_same_rows(rows_of(result_df), one_by_one.expected_final_state(any_dir))


def test_restarted_update_is_idempotent_and_does_not_reuse_ids(
    spark, data_of, target, stopped_before
):
    data_dir = data_of(
        chips=[chip(1), chip(2)],
        pets=[pet(1)],
        registry_changes=[
            rekey_change(1, 2, 70),
            rekey_change(2, 9, 500),
            change(3, "delete_chip", chip_id=70),
        ],
        chip_intake=[offered_chip(1, 1, "chip-old-2")],
        pet_intake=[offered_pet(1, 1, None)],
        link_changes=[link(1, 2, 71)],
        tag_attempts=[attempt(1, chip_id=71)],
    )
    with stopped_before("chip_intake_verdicts"):
        update_registry_from_feeds(spark, data_dir, target)
    assert column(spark, target, CHIPS, "notes") == {1: None}
    for _ in range(2):
        update_registry_from_feeds(spark, data_dir, target)
    assert column(spark, target, CHIPS, "notes") == {1: None, 71: "[demo T1] "}
    assert column(spark, target, PETS, "chip_id") == {1: 1, 2: 71}
    assert len(stored(spark, target, AUDIT_LOG)) == 2


def test_reports_use_data_skipping_and_rebuild_only_stale_layouts(
    spark, small_dir, awkward_dir, target, as_on_a_cluster, with_settings
):
    Snapshot.open(spark, target).start_from(small_dir, PETS, CHIPS)
    layouts.write_clustered(spark, awkward_dir, target)
    as_of = date(2020, 3, 31)
    expected = rows_of(monthly_count_by_site(spark, small_dir, as_of))
    assert rows_of(report_from_layouts(spark, target, "Q1", as_of)) == expected

    version = Snapshot.open(spark, target).version
    with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        report_dfs = [
            report_from_layouts(spark, target, report) for report in ("Q1", "Q2", "Q3")
        ]
        q1_plan, q2_plan, q3_plan = map(plan_of, report_dfs)
    assert Snapshot.open(spark, target).version == version
    assert "EqualTo(plain_text,felinos)" in q1_plan
    assert "Bucketed: true" in q2_plan and "Exchange" not in q2_plan
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ >= 2024", q3_plan)
