"""Tests for registry setup and inserts: load results, stored rows and restart behavior."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from chipledger.plans.loading import batches, layouts
from chipledger.plans.loading.upsert import upsert_chips_by_code
from chipledger.schema import BREEDS, CHIP_INTAKE, CHIPS, PET_INTAKE, PETS, SITES
from chipledger.sources.snapshots import Snapshot
from tests import one_by_one
from tests.rows import chip, offered_chip, offered_pet, pet
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    rows_of,
    stored,
    collect_as_dict,
)

BATCH_LOADERS = {"chip": batches.load_chip_batches, "pet": batches.load_pet_batches}


@pytest.mark.parametrize("kind", BATCH_LOADERS)
def test_batch_load_matches_sequential_reference(spark, any_dir, target, kind):
    results = rows_of(BATCH_LOADERS[kind](spark, any_dir, target))
    assert_same_rows(results, one_by_one.expected_batch_results(any_dir, kind))
    ids_before = [row["id"] for row in load_rows(any_dir, f"{kind}s")]
    ids_after = [
        row["id"] for row in stored(spark, target, CHIPS if kind == "chip" else PETS)
    ]
    assert sorted(ids_after) == sorted(
        ids_before + [row["id"] for row in results if row["accepted"]]
    )


def get_quarantine_violations(spark, target, intake_table) -> dict[int, list[str]]:
    rows = stored(spark, target, batches.get_quarantine_table(intake_table))
    assert len(rows) == len({row["row_id"] for row in rows})
    return {
        row["row_id"]: [violation["rule"] for violation in row["breaches"]]
        for row in rows
    }


def test_rejected_batch_does_not_block_later_batches(spark, data_of, target):
    intake_rows = [
        offered_chip(1, 1, "A", deleted=None, omitted=["deleted"]),
        *(offered_chip(2, 2, "á "), offered_chip(3, 2, "B")),
        offered_chip(4, 3, "B"),
        offered_chip(5, 4, "chip-old-9", deleted=2),
    ]
    data_dir = data_of(chips=[chip(9)], chip_intake=intake_rows)
    results_df = batches.load_chip_batches(spark, data_dir, target)
    assert collect_as_dict(results_df, "row_id", "id") == {
        1: 10,
        2: None,
        3: None,
        4: 11,
        5: None,
    }
    assert {(c["code"], c["deleted"]) for c in stored(spark, target, CHIPS)} >= {
        ("A", 0),
        ("B", 0),
    }
    assert get_quarantine_violations(spark, target, CHIP_INTAKE) == {
        2: ["unique"],
        3: [],
        5: ["flag", "unique"],
    }


@pytest.mark.parametrize("in_first_run", [1, 6])
def test_violations_are_independent_of_run_boundaries(
    spark, data_of, target, in_first_run
):
    intake_rows = [
        offered_chip(1, 1, "A"),
        *(
            offered_chip(2, 2, "a"),
            offered_chip(3, 2, "A "),
            offered_chip(4, 2, "B", deleted=2),
        ),
        offered_chip(5, 3, "á", deleted=2),
        offered_chip(6, 4, "B"),
    ]
    for row_count in sorted({in_first_run, len(intake_rows)}):
        data_dir = data_of(chips=[chip(9)], chip_intake=intake_rows[:row_count])
        batches.load_chip_batches(spark, data_dir, target)
    expected = {2: ["unique"], 3: ["unique"], 4: ["flag"], 5: ["flag", "unique"]}
    assert get_quarantine_violations(spark, target, CHIP_INTAKE) == expected


def test_pet_chip_id_must_be_null_or_reference_unassigned_chip(spark, data_of, target):
    chip_ids_by_batch = {1: [None, None], 2: [1], 3: [99], 4: [2, 2], 5: [2]}
    intake_rows = [
        offered_pet(batch * 10 + index, batch, chip_id)
        for batch, chip_ids in chip_ids_by_batch.items()
        for index, chip_id in enumerate(chip_ids)
    ]
    data_dir = data_of(chips=[chip(1), chip(2)], pets=[pet(1)], pet_intake=intake_rows)
    batches.load_pet_batches(spark, data_dir, target)
    expected = {20: ["unique"], 30: ["foreign_key"], 40: [], 41: ["unique"]}
    assert get_quarantine_violations(spark, target, PET_INTAKE) == expected


def test_batch_load_is_atomic_and_idempotent(spark, data_of, target, stopped_before):
    data_dir = data_of(pet_intake=[offered_pet(1, 1, None), offered_pet(2, 1, None)])
    with stopped_before("verdicts"):
        batches.load_pet_batches(spark, data_dir, target)
    assert stored(spark, target, PETS) == []

    batches.load_pet_batches(spark, data_dir, target)
    append_rows(
        data_dir, "pet_intake", [offered_pet(3, 1, None), offered_pet(4, 2, None)]
    )
    for _ in range(2):
        results_df = batches.load_pet_batches(spark, data_dir, target)
        assert collect_as_dict(results_df, "row_id", "id") == {1: 1, 2: 2, 4: 3}
    assert len(stored(spark, target, PETS)) == 3
    assert get_quarantine_violations(spark, target, PET_INTAKE) == {3: ["batch_closed"]}


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, target, stopped_before):
    with stopped_before("quarantine"):
        upsert_chips_by_code(spark, awkward_dir, target)
    assert_same_rows(stored(spark, target, CHIPS), load_rows(awkward_dir, "chips"))

    upsert_chips_by_code(spark, awkward_dir, target)
    first_run_rows = stored(spark, target, CHIPS)
    violations = get_quarantine_violations(spark, target, CHIP_INTAKE)
    assert violations and all(violations.values())
    upsert_chips_by_code(spark, awkward_dir, target)
    assert_same_rows(stored(spark, target, CHIPS), first_run_rows)
    assert get_quarantine_violations(spark, target, CHIP_INTAKE) == violations


def test_intake_rows_get_unique_consecutive_numbers(spark, any_dir):
    rows = rows_of(batches.number_rows(spark, any_dir))
    assert sorted(row.pop("n") for row in rows) == list(range(1, len(rows) + 1))
    intake_rows = load_rows(any_dir, "chip_intake")
    assert_same_rows(
        rows, [{"row_id": row["row_id"], "code": row["code"]} for row in intake_rows]
    )


def test_rerun_overwrites_clustered_tables(spark, small_dir, awkward_dir, target):
    for data_dir in (small_dir, awkward_dir):
        layouts.write_clustered(spark, data_dir, target)
    snapshot = Snapshot.open(spark, target)
    for layout in (layouts.CHIPS_BY_SITE, layouts.PETS_BY_SPECIES):
        assert_same_rows(
            rows_of(layout.search(snapshot)), load_rows(awkward_dir, layout.source.name)
        )


def test_clustered_search_filters_by_site_and_date_range(spark, data_of, target):
    dates = [
        date(2022, 12, 30),
        date(2022, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 2),
        None,
    ]
    chips = [
        chip(id_, implanted_on=day, site="NÓRTH ") for id_, day in enumerate(dates)
    ]
    layouts.write_clustered(
        spark, data_of(chips=[*chips, chip(9, implanted_on=dates[1])]), target
    )
    actual_df = layouts.CHIPS_BY_SITE.search(
        Snapshot.open(spark, target), "North", dates[1], dates[2]
    )
    assert sorted(row["id"] for row in rows_of(actual_df)) == [1, 2]


def test_rerun_overwrites_bucketed_tables(spark, small_dir, data_of, target):
    layouts.write_bucketed(spark, small_dir, target, "bucketed")
    data_dir = data_of(pets=[pet(1), pet(2, chip_id=None)], chips=[chip(1), chip(3)])
    assert layouts.write_bucketed(spark, data_dir, target, "bucketed").count() == 1
    chipped, unchipped = load_rows(data_dir, "pets")
    assert rows_of(spark.table("bucketed.pets_by_chip")) == [chipped]
    assert rows_of(spark.table("bucketed.pets_unbucketed")) == [unchipped]
    assert_same_rows(
        rows_of(spark.table("bucketed.chips_by_id")), load_rows(data_dir, "chips")
    )
