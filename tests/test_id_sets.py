"""Tests comparing bitmap-backed and table-backed ID sets against Python sets."""

import pytest

from chipledger.operators.id_sets import MAX_BLOCKS, IdSet, deduplicate_rows
from tests.support import assert_same_rows, create_dataframe, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("most_blocks", [MAX_BLOCKS, 1])
def test_membership_is_exact(spark, most_blocks):
    members = {-(2**63), 2**63 - 1, *range(-700, 700, 3)}
    values = [
        None,
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        2**40,
        *range(-1100, 1100),
        *range(9),
    ]
    id_set = IdSet.of(
        create_dataframe(spark, "id long", [(v,) for v in [None, 2, *members]]),
        most_blocks,
    )
    df = create_dataframe(spark, "link long", [(value,) for value in values])
    assert id_set.is_bitmap == (most_blocks > 1)
    for result_df, is_member in (
        (id_set.inside(df, "link"), True),
        (id_set.outside(df, "link"), False),
    ):
        expected = [
            {"link": value} for value in values if (value in members) == is_member
        ]
        assert_same_rows(rows_of(result_df), expected)
    expected_flagged = [
        {"link": value, "known": value in members or None} for value in values
    ]
    assert_same_rows(rows_of(id_set.flagged(df, "link", "known")), expected_flagged)


def test_removes_only_exact_duplicates(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (0, "a"), (None, "a"), (None, "a")]
    df = create_dataframe(spark, "key long, text string", rows)
    assert_same_rows(rows_of(deduplicate_rows(df, "key")), rows_of(df.distinct()))
