"""Tests that typo detection shuffles only the strings that have a match one edit away."""

from chipledger.operators.typos import find_one_edit_edges
from tests.support import rows_of, count_shuffled_rows


def test_unmatched_strings_are_not_shuffled(spark, as_on_a_cluster):
    # Generate pairs of synthetic names that differ in their last two characters.
    name_expr = "concat(md5(string(id DIV 2)), if(id % 2 = 0, 'xx', 'yy'))"
    texts_df = spark.range(2_001).selectExpr(
        "id", f"if(id < 2000, {name_expr}, md5('0') || 'xz') AS text"
    )
    edges_df = find_one_edit_edges(texts_df, 10)
    assert rows_of(edges_df) == [{"a": 0, "b": 2_000}]
    assert (
        count_shuffled_rows(edges_df, "text") + count_shuffled_rows(edges_df, "rest")
        < 20
    )
