"""Test tables that are large relative to their feeds, and helpers to measure shuffle volume."""

from tests.rows import chip, pet
from tests.test_skew import shuffled_rows_per_task

ROWS = 20_000
SAMPLE_IDS = range(0, ROWS, 25)
MANY_CHIPS = [chip(id_, site=None, notes=None) for id_ in range(ROWS)]
MANY_PETS = [pet(id_, breed=None) for id_ in range(ROWS)]


def max_shuffle_read_rows(spark, action) -> int:
    """Return the maximum number of shuffle rows read by any stage of an action."""
    return max(map(sum, shuffled_rows_per_task(spark, action)))


def update_sample_rows(rows: list[dict], **updates) -> list[dict]:
    return [row | updates if row["id"] in SAMPLE_IDS else row for row in rows]
