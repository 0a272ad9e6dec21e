"""Tests for applying the change feed: results, rejections, persisted state and restarts."""

from random import Random

import pytest

from chipledger.plans.changes import cascades, links, lock_order, species, updates
from chipledger.plans.changes.chains import resolve_rekey_chains
from chipledger.plans.changes.lock_order import opposite_order_updates
from chipledger.plans.changes.replay import replay_change_feed
from chipledger.schema import BREEDS, CHIPS, PETS, SPECIES
from tests import one_by_one
from tests.rows import (
    NOON,
    make_catalogs,
    change,
    chip,
    days_ago,
    link,
    pet,
    rekey_change,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    rows_of,
    stored,
    collect_as_dict,
)

TABLES_BY_WRITER = {
    updates.update_chips_by_key: [CHIPS],
    updates.update_pets_by_key: [PETS],
    updates.stamp_notes: [CHIPS],
    cascades.rekey_cascade: [CHIPS, PETS],
    cascades.delete_set_null: [CHIPS, PETS],
    cascades.delete_cascade: [SPECIES, BREEDS],
    replay_change_feed: [CHIPS, PETS],
    links.relink_pet_chip: [PETS],
    links.assign_spare_chips: [PETS],
    species.rekey_species_cascade: [SPECIES, BREEDS],
}


@pytest.mark.parametrize("job", TABLES_BY_WRITER, ids=lambda job: job.__name__)
def test_writes_are_atomic_and_idempotent(
    spark, small_dir, target, stopped_before, job
):
    tables = TABLES_BY_WRITER[job]
    with stopped_before(
        f"/{tables[0].name}/{'write=' if tables[0].arrangement else ''}v"
    ):
        job(spark, small_dir, target)
    for table in tables:
        assert_same_rows(stored(spark, target, table), load_rows(small_dir, table.name))

    job(spark, small_dir, target)
    first_run_rows = {table: stored(spark, target, table) for table in tables}
    job(spark, small_dir, target)
    for table in tables:
        assert sorted(map(str, first_run_rows[table])) != sorted(
            map(str, load_rows(small_dir, table.name))
        )
        assert_same_rows(stored(spark, target, table), first_run_rows[table])


def test_reports_rejected_updates_and_keeps_last_valid_update(spark, data_of, target):
    feed = [
        change(1, "set_name", pet_id=1, new_text="Kirb"),
        change(2, "set_name", pet_id=1, new_text=None),
        change(3, "set_born_on", pet_id=1, new_date=days_ago(-1)),
        change(4, "set_owner", pet_id=1, new_text="o" * 121),
    ]
    data_dir = data_of(pets=[pet(1)], registry_changes=feed * 2)
    for _ in range(2):
        updates.update_pets_by_key(spark, data_dir, target)
    assert stored(spark, target, PETS) == [pet(1, name="Kirb", breed=None)]
    rejections = stored(spark, target, updates.get_rejections_table(PETS))
    assert sorted((row["change_id"], row["rule"]) for row in rejections) == [
        (2, "not_null"),
        (3, "not_future"),
        (4, "max_length"),
    ]


def test_update_allows_future_implant_date(spark, data_of):
    feed = [change(1, "set_implanted_on", chip_id=1, new_date=days_ago(-1))]
    result_df = updates.update_chips_by_key(
        spark, data_of(chips=[chip(1)], registry_changes=feed)
    )
    assert collect_as_dict(result_df, "id", "implanted_on") == {1: days_ago(-1)}


def test_reports_rejected_rekeys(spark, data_of, target):
    id_mapping = {1: None, 2: -5, 3: 6, 4: 40, 5: 40, 6: 60}
    data_dir = data_of(
        chips=[chip(id_) for id_ in id_mapping],
        pets=[pet(6)],
        registry_changes=[
            rekey_change(old_id, old_id, new_id)
            for old_id, new_id in id_mapping.items()
        ],
    )
    cascades.rekey_cascade(spark, data_dir, target)
    requests = stored(spark, target, cascades.REKEY_REQUESTS)
    assert {row["old_id"]: row["refused_for"] for row in requests} == {
        1: "not_null",
        2: "unsigned",
        3: "id_in_use",
        4: "id_contested",
        5: "id_contested",
        6: None,
    }
    assert stored(spark, target, PETS)[0]["chip_id"] == 60


def test_replay_matches_sequential_reference(spark, any_dir):
    assert_same_rows(
        rows_of(replay_change_feed(spark, any_dir)),
        one_by_one.expected_replay_state(any_dir),
    )


def test_replay_resolves_chip_id_as_of_each_change(spark, data_of, target):
    feed = [
        *(
            rekey_change(1, 1, 3),
            rekey_change(2, 2, 1),
            change(3, "set_site", chip_id=1, new_text="second"),
        ),
        *(change(4, "set_site", chip_id=2, new_text="nobody"), rekey_change(5, 3, 2)),
    ]
    data_dir = data_of(
        chips=[chip(1), chip(2)], pets=[pet(1), pet(2)], registry_changes=feed
    )
    swapped_df = replay_change_feed(spark, data_dir, target)
    assert collect_as_dict(swapped_df, "pet_id", "chip_id") == {1: 2, 2: 1}
    assert collect_as_dict(swapped_df, "pet_id", "site") == {1: None, 2: "second"}

    append_rows(data_dir, "registry_changes", [change(6, "delete_chip", chip_id=1)])
    after_delete_df = replay_change_feed(spark, data_dir, target)
    assert collect_as_dict(after_delete_df, "pet_id", "chip_id") == {1: 2, 2: None}


def test_resolves_rekey_chain_with_repeated_cycles(spark, data_of):
    feed = [rekey_change(step, 1 + step % 3, 1 + (step + 1) % 3) for step in range(300)]
    resolved_df = resolve_rekey_chains(
        spark, data_of(chips=[chip(1)], registry_changes=feed)
    )
    assert rows_of(resolved_df) == [
        {"id": 1, "final_id": 1, "hops": 300, "last_change_id": 299, "shared": False}
    ]


def test_link_changes_match_sequential_reference(spark, any_dir):
    assert_same_rows(
        rows_of(links.relink_pet_chip(spark, any_dir)),
        one_by_one.expected_link_outcomes(any_dir),
    )


def test_swapping_chips_requires_unlinking_one_first(spark, data_of, target):
    requests = [
        *(link(1, 1, 2), link(2, 2, 1), link(3, 1, 99), link(4, 3, 77), link(5, 9, 1)),
        *(
            link(6, 1, None),
            link(7, 2, 1),
            link(8, 1, 2),
            link(9, 3, None),
            link(10, 3, 77),
        ),
    ]
    pets = [pet(1), pet(2), pet(3, chip_id=77)]
    data_dir = data_of(chips=[chip(1), chip(2)], pets=pets, link_changes=requests * 2)
    links.relink_pet_chip(spark, data_dir, target)
    assert {p["id"]: p["chip_id"] for p in stored(spark, target, PETS)} == {
        1: 2,
        2: 1,
        3: None,
    }
    quarantined_rows = stored(spark, target, links.LINK_CHANGES_QUARANTINE)
    violations = sorted((row["request_id"], row["rule"]) for row in quarantined_rows)
    assert violations == [
        (1, "unique"),
        (2, "unique"),
        (3, "foreign_key"),
        (10, "foreign_key"),
    ]


def test_species_rekeys_match_sequential_reference(spark, any_dir):
    result_df = species.rekey_species_cascade(spark, any_dir)
    assert_same_rows(rows_of(result_df), one_by_one.expected_rekeyed_catalogs(any_dir))


def test_reports_rejected_species_rekeys(spark, data_of, target):
    expected_reasons = {
        (1, 2): "id_in_use",
        (1, 2**32): "out_of_range",
        (1, None): "not_null",
        (1, 2**32 - 1): None,
        (1, 5): "not_found",
        (None, 5): "not_found",
        (2, 2): None,
        (2, 1): None,
    }
    requests = [
        dict(
            request_id=request_id,
            requested_at=NOON,
            species_id=old_id,
            new_species_id=new_id,
        )
        for request_id, (old_id, new_id) in enumerate(expected_reasons)
    ]
    data_dir = data_of(**make_catalogs(breeds=(1, 1)), species_rekeys=requests)
    species.rekey_species_cascade(spark, data_dir, target)
    results = stored(spark, target, species.REKEY_RESULTS)
    assert {
        (r["species_id"], r["new_species_id"]): r["refused_for"] for r in results
    } == expected_reasons
    assert {b["id"]: b["species_id"] for b in stored(spark, target, BREEDS)} == {
        1: 2**32 - 1,
        2: 1,
    }


def make_transactions(*lock_orders: list[tuple[str, int]]) -> list[dict]:
    accesses = [
        (txn_id, row_key)
        for txn_id, order in enumerate(lock_orders)
        for row_key in order
    ]
    return [
        change(change_id, "touch", txn_id=txn_id, **{key_col: id_})
        for change_id, (txn_id, (key_col, id_)) in enumerate(accesses)
    ]


def test_detects_lock_order_inversions_across_transaction_sizes(
    spark, as_on_a_cluster, data_of
):
    rng = Random(3)
    row_keys = [
        (key_col, id_) for key_col in ("pet_id", "chip_id") for id_ in range(300)
    ]
    sizes = [600, 500, 400, 300, 120, 50, *[6] * 100, *[2] * 100]
    data_dir = data_of(
        registry_changes=make_transactions(*(rng.sample(row_keys, n) for n in sizes))
    )
    result_df = opposite_order_updates(spark, data_dir)
    assert assert_matches_sql(result_df, opposite_order_updates, data_dir)


def test_compares_large_transactions_without_enumerating_all_pairs(spark, data_of):
    base_order = [
        (key_col, id_) for id_ in range(30_000) for key_col in ("pet_id", "chip_id")
    ]
    swapped_order = [*base_order[:20], base_order[21], base_order[20], *base_order[22:]]
    data_dir = data_of(registry_changes=make_transactions(base_order, swapped_order))
    assert rows_of(opposite_order_updates(spark, data_dir)) == [
        {
            "pet_id": 10,
            "chip_id": 10,
            "pet_first": 1,
            "chip_first": 1,
            "first_txn_id": 0,
        }
    ]


@pytest.mark.parametrize("interleaved", [False, True])
def test_identical_lock_orders_generate_no_pairs(
    spark, data_of, monkeypatch, interleaved
):
    order = [(key_col, id_) for id_ in range(200) for key_col in ("pet_id", "chip_id")]
    order = order if interleaved else sorted(order)
    data_dir = data_of(registry_changes=make_transactions(*[order] * 200))
    generate_pairs = lock_order._sightings
    captured_dfs = []
    monkeypatch.setattr(
        lock_order,
        "_sightings",
        lambda df: captured_dfs.append(generate_pairs(df)) or captured_dfs[0],
    )
    assert (
        rows_of(opposite_order_updates(spark, data_dir))
        == rows_of(captured_dfs[0])
        == []
    )


def test_counts_include_all_merged_transactions(spark, data_of):
    order = [("pet_id", 1), ("chip_id", 2)]
    data_dir = data_of(
        registry_changes=make_transactions(order[:1], *[order] * 3, *[order[::-1]] * 2)
    )
    assert rows_of(opposite_order_updates(spark, data_dir)) == [
        {"pet_id": 1, "chip_id": 2, "pet_first": 3, "chip_first": 2, "first_txn_id": 1}
    ]
