"""Tests that stream results are independent of arrival order, micro-batch boundaries and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chipledger.jobs import all_jobs
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import SchemaMismatchError
from chipledger.streaming import bursts, chips, increments, locks
from tests.rows import attempt, change, chip, offered_chip
from tests.support import (
    INPUT_TABLES,
    append_rows,
    assert_matches_sql,
    rows_of,
    stored,
    collect_as_dict,
)

STREAMED_TABLES = {
    "stream_chip_intake": "chip_intake",
    "stream_chip_changes": "registry_changes",
    "stream_monthly_implants": "pets",
    "stream_first_five_per_day": "chips",
    "stream_lock_error_windows": "audit_log",
    "stream_contention_bursts": "tag_attempts",
    "stream_call_outcomes": "tag_attempts",
}


def fail_after_commit(*_):
    raise OSError("died after the commit")


def test_late_arriving_failure_merges_two_bursts(spark, data_of, target):
    def make_failures(*seconds):
        return [attempt(int(s * 10), s, error_code=1213, call_id=1) for s in seconds]

    def compute_burst_sizes():
        bursts_df = bursts.stream_contention_bursts(spark, data_dir, target).orderBy(
            "first_at"
        )
        return [(row["failures"], row["calls"]) for row in rows_of(bursts_df)]

    data_dir = data_of(tag_attempts=make_failures(0, 60, 180, 240.1))
    assert compute_burst_sizes() == [(2, 1), (1, 1), (1, 1)]
    append_rows(data_dir, "tag_attempts", make_failures(120, 180))
    assert compute_burst_sizes() == [(4, 1), (1, 1)]


def test_late_changes_do_not_overwrite_newer_values_or_undo_deletes(
    spark, data_of, target
):
    changes = [
        change(5, "set_site", chip_id=1, new_text=None),
        change(6, "delete_chip", chip_id=2),
    ]
    data_dir = data_of(
        chips=[chip(1, site="stored"), chip(2)], registry_changes=changes
    )
    chips.stream_chip_changes(spark, data_dir, target)
    late_changes = [
        change(4, "set_site", chip_id=1, new_text="old"),
        change(9, "set_site", chip_id=2),
    ]
    append_rows(data_dir, "registry_changes", late_changes)
    [row] = rows_of(chips.stream_chip_changes(spark, data_dir, target))
    assert (row["id"], row["site"], row["last_change_id"]) == (1, None, 5)


def test_invalid_intake_rows_are_quarantined_once(spark, data_of, target):
    intake_rows = [
        offered_chip(1, 1, "chip-old-1"),
        offered_chip(2, 1, None, deleted=3),
        offered_chip(3, 1, "A"),
    ]
    data_dir = data_of(chips=[chip(1)], chip_intake=intake_rows)
    append_rows(data_dir, "chip_intake", intake_rows)
    new_chips_df = chips.stream_chip_intake(
        spark, data_dir, target, files_per_increment=1
    )
    assert collect_as_dict(new_chips_df, "code", "offers") == {"A": 1}
    quarantined = stored(spark, target, chips.NEW_CHIPS_QUARANTINE)
    violations = [
        (row["row_id"], [violation["rule"] for violation in row["breaches"]])
        for row in quarantined
    ]
    assert sorted(violations) == [(1, ["unique"]), (2, ["not_null", "flag"])]


def test_micro_batch_output_is_compacted(spark, data_of, target):
    data_dir = data_of()
    for attempt_id in range(20):
        append_rows(
            data_dir, "tag_attempts", [attempt(attempt_id, call_id=attempt_id % 3)]
        )
    calls_df = locks.stream_call_outcomes(
        spark, data_dir, target, files_per_increment=1
    )
    assert collect_as_dict(calls_df, "call_id", "attempts") == {0: 7, 1: 7, 2: 6}
    assert len(Snapshot.open(spark, target).folders_of(locks.CALLS.table)) < 10


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_invalid_streaming_source_raises(spark, small_dir, tmp_path, target, name):
    job = all_jobs()[name]
    table = INPUT_TABLES[STREAMED_TABLES[name]]
    with pytest.raises(AnalysisException, match=f"{table.name}.parquet"):
        job(spark, str(tmp_path))

    arrow_table = pq.read_table(f"{small_dir}/{table.name}.parquet")
    pq.write_table(arrow_table.remove_column(0), tmp_path / f"{table.name}.parquet")
    with pytest.raises(SchemaMismatchError, match="is missing"):
        job(spark, str(tmp_path))

    Snapshot.open(spark, target).start_from(small_dir, table)
    with pytest.raises(ValueError, match="is a registry"):
        job(spark, target)
