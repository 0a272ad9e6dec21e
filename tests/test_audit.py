"""Tests for note tagging, the audit log and saved run summaries."""

from datetime import datetime

from chipledger.plans.audit.log import audit_rows
from chipledger.plans.audit.tagging import tag_notes_with_audit
from chipledger.plans.timings.run_times import RUN_SUMMARY, save_run_summary
from chipledger.schema import AUDIT_LOG, CHIPS
from tests.rows import attempt, chip
from tests.support import (
    append_rows,
    assert_same_rows,
    load_rows,
    rows_of,
    stored,
    collect_as_dict,
)


def test_audit_rows_are_appended_exactly_once(spark, small_dir, target):
    appended_rows = rows_of(audit_rows(spark, small_dir, target))
    assert rows_of(audit_rows(spark, small_dir, target)) == []
    assert_same_rows(
        stored(spark, target, AUDIT_LOG),
        load_rows(small_dir, "audit_log") + appended_rows,
    )


def test_short_tag_is_applied_after_many_oversized_tags(spark, data_of):
    original_notes = "n" * 249
    attempts = [
        *(attempt(i, label="l" * 40) for i in range(500)),
        attempt(500, label=""),
    ]
    tagged_df = tag_notes_with_audit(
        spark, data_of(chips=[chip(1, notes=original_notes)], tag_attempts=attempts)
    )
    assert collect_as_dict(tagged_df, "id", "notes") == {1: f"[ T1] {original_notes}"}


def test_null_label_clears_notes(spark, data_of):
    chips = [chip(1, notes="n" * 255), chip(2, notes="old")]
    attempts = [
        *(attempt(1), attempt(2, label=None), attempt(3, attempt=2)),
        attempt(4, chip_id=2, label=None),
    ]
    tagged_df = tag_notes_with_audit(spark, data_of(chips=chips, tag_attempts=attempts))
    assert collect_as_dict(tagged_df, "id", "notes") == {1: "[demo T2] ", 2: None}


def test_attempts_are_applied_and_logged_exactly_once(
    spark, data_of, target, stopped_before
):
    data_dir = data_of(
        chips=[chip(1)], tag_attempts=[attempt(1, error_code=1213), attempt(2)]
    )
    with stopped_before("applied_attempts"):
        tag_notes_with_audit(spark, data_dir, target)
    assert stored(spark, target, CHIPS)[0]["notes"] is None
    assert stored(spark, target, AUDIT_LOG) == []

    audit_rows(spark, data_dir, target)
    tag_notes_with_audit(spark, data_dir, target)
    append_rows(data_dir, "tag_attempts", [attempt(2), attempt(3, label="next")])
    notes = collect_as_dict(
        tag_notes_with_audit(spark, data_dir, target), "id", "notes"
    )
    assert notes == {1: "[next T1] [demo T1] "}
    log_rows = sorted(stored(spark, target, AUDIT_LOG), key=lambda row: row["id"])
    assert [row["id"] for row in log_rows] == [1, 2, 3, 4, 5, 6]
    assert [row["detail"] for row in log_rows[1::2]] == ["deadlock", "commit", "commit"]


def test_summaries_are_saved_with_sequential_ids_and_timestamps(
    spark, small_dir, awkward_dir, target
):
    monday = datetime(2024, 9, 2, 8, 0, 0, 5)
    tuesday = datetime(2024, 9, 3, 8)
    first_count = save_run_summary(spark, small_dir, target, saved_at=monday).count()
    save_run_summary(spark, small_dir, target)
    second_count = save_run_summary(
        spark, awkward_dir, target, saved_at=tuesday
    ).count()
    saved_rows = sorted(stored(spark, target, RUN_SUMMARY), key=lambda row: row["id"])
    assert [row["id"] for row in saved_rows] == list(
        range(1, first_count + second_count + 1)
    )
    timestamps = [row["measured_at"] for row in saved_rows]
    assert (
        timestamps
        == [monday.replace(microsecond=0)] * first_count + [tuesday] * second_count
    )
