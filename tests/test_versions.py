"""Tests for single-value updates and version diffs, checked against a row-by-row reference."""

import random

import pytest

from chipledger.cli import main
from chipledger.defaults import BREZAL
from chipledger.operators.differences import diff_snapshots, find_changed_blocks
from chipledger.plans.changes.versions import (
    compare_registry_versions,
    diff_versions,
    set_value,
)
from chipledger.schema import CHIPS, PETS
from chipledger.sources.snapshots import Snapshot
from tests import one_by_one
from tests.rows import chip, pet
from tests.support import assert_same_rows, create_dataframe, rows_of, collect_as_dict

DDL = "id long, a string, b string"


@pytest.mark.parametrize("block_bits", [0, 4, 63])
def test_snapshot_diff_matches_full_comparison(spark, as_on_a_cluster, block_bits):
    rng = random.Random(block_bits)
    values = [None, "", "x", "X", "x "]
    before = {
        id_: rng.choices(values, k=2) for id_ in rng.sample(range(-900, 900), 1000)
    }
    after = {id_: row for id_, row in before.items() if rng.random() > 0.02}
    after |= {id_: rng.choices(values, k=2) for id_ in rng.sample(range(-900, 900), 60)}
    before |= {
        2**62: [None, "x"],
        5000: ["p", "q"],
        5001: ["r", "s"],
        6000: ["ab", "c"],
    }
    after |= {2**62: ["x", None], 5000: ["r", "s"], 5001: ["p", "q"], 6000: ["a", "bc"]}

    dfs = [
        create_dataframe(spark, DDL, [(k, *v) for k, v in rows.items()])
        for rows in (before, after)
    ]
    states = [
        {k: dict(zip("ab", v)) for k, v in rows.items()} for rows in (before, after)
    ]
    diff_df = diff_snapshots(*dfs, block_bits)
    assert_same_rows(rows_of(diff_df), one_by_one.diff_tables(*states, ["a", "b"]))


def test_only_changed_blocks_are_joined(spark):
    before_df = spark.range(100_000).selectExpr("id", "string(id) AS text")
    after_df = before_df.repartition(3).selectExpr(
        "id", "if(id = 5000, 'new', text) AS text"
    )
    assert rows_of(find_changed_blocks(before_df, after_df)) == [{"block": 5000 >> 10}]


def test_version_diffs_reflect_feeds_and_single_move(spark, any_dir):
    expected = one_by_one.expected_version_diffs(any_dir, 7, BREZAL)
    diff_df = compare_registry_versions(spark, any_dir)
    assert [*dict(diff_df.dtypes).values()] == [
        "int",
        "string",
        "bigint",
        *4 * ["string"],
    ]
    assert_same_rows(rows_of(diff_df), expected)


@pytest.fixture
def registry(spark, data_of, target):
    Snapshot.open(spark, target).start_from(
        data_of(chips=[chip(1)], pets=[pet(1)]), CHIPS, PETS
    )
    return target


def test_any_two_versions_can_be_compared(spark, registry):
    main(
        [
            "set_value",
            registry,
            "--row-id",
            "1",
            "--column",
            "notes",
            "--value",
            "x' OR ''='",
        ]
    )
    set_value(spark, registry, "pets", 1, "born_on", "2020-02-29")
    set_value(spark, registry, "chips", 1, "notes", None)

    def get_new_values(*versions):
        return collect_as_dict(
            diff_versions(spark, registry, *versions), "column_name", "new_value"
        )

    assert get_new_values(1, 2) == {"notes": "x' OR ''='"}
    assert get_new_values(1, 4) == {"born_on": "2020-02-29"}
    assert get_new_values() == {"notes": None}
    assert {
        row["outcome"] for row in rows_of(diff_versions(spark, registry, 1, 0))
    } == {"removed"}
    with pytest.raises(ValueError, match="versions 0 to 4"):
        diff_versions(spark, registry, 1, 5)


@pytest.mark.parametrize(
    ("column", "value", "reason"),
    [
        ("name", None, "not_null"),
        ("owner", "o" * 121, "max_length"),
        ("born_on", "2024-09-01", "not_future"),
        ("born_on", "soon", "no value for"),
        ("chip_id", "2", "must be one of"),
    ],
)
def test_invalid_value_is_not_committed(spark, registry, column, value, reason):
    with pytest.raises(ValueError, match=reason):
        set_value(spark, registry, "pets", 1, column, value)
    assert Snapshot.open(spark, registry).version == 1
