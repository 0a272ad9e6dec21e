"""Test exact deduplication against a reference implementation that groups by the full text."""

import random
import re
from collections import defaultdict
from functools import partial

import pytest

from chipledger.llm import exact_copies
from chipledger.llm.corpus import only
from chipledger.llm.exact_copies import (
    group_exact_duplicates,
    drop_exact_duplicates,
    find_exact_copies,
)
from chipledger.operators import screening
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    corpus,
    generate_prose,
)
from tests.support import assert_same_rows, rows_of, count_shuffled_rows


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        {
            "doc_id": i,
            "keep_id": min(rows)[1],
            "group_size": len(rows),
            "kept": i == min(rows)[1],
        }
        for rows in groups.values()
        for _, i in rows
    ]


@pytest.mark.parametrize("first_width", [3, 128])
def test_duplicate_groups_match_reference(spark, as_on_a_cluster, first_width):
    rng = random.Random(1)
    long_text = generate_prose(3000, seed=1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(9))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "b",
        f" {long_text}\na",
        "a" + long_text,
        *["hot text"] * 200,
    ]
    groups_df = group_exact_duplicates(corpus(spark, texts), first_width=first_width)
    assert_same_rows(rows_of(groups_df), reference_exact_dedup(texts))


def test_keeps_longest_duplicate_and_ignores_only_ascii_whitespace(spark):
    docs_df = corpus(spark, ["ab", "a  b", "a\t\nb", "a b"], (-(2**63), "a b"))
    assert {row["doc_id"] for row in rows_of(drop_exact_duplicates(docs_df))} == {1, 3}


def test_deduplicates_identical_rows_and_preserves_columns(spark):
    docs_df = corpus(spark, ["one", "two"], (0, "one"), (None, "three"))
    assert sorted(
        row["group_size"] for row in rows_of(group_exact_duplicates(docs_df))
    ) == [1, 2, 2]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(rows_of(deduped_df), rows_of(corpus(spark, ["one", "two"])))


def test_unique_texts_are_not_shuffled(spark, as_on_a_cluster, monkeypatch):
    def split_spy(df, *args):
        row_counts.append(df.count())
        return original_split(df, *args)

    row_counts = []
    original_split = exact_copies._split
    monkeypatch.setattr(exact_copies, "_split", split_spy)
    texts = [generate_prose(60, seed) for seed in range(200)]
    deduped_df = drop_exact_duplicates(corpus(spark, texts + texts[:3]))
    assert row_counts == [6]
    assert count_shuffled_rows(deduped_df, "text") == 3
    assert sorted(row["doc_id"] for row in rows_of(deduped_df)) == list(range(200))


def test_saturated_bloom_filters_do_not_affect_results(spark, monkeypatch):
    for module, filter_fn in (
        ("exact_copies", screening.flagged_if_among),
        ("corpus", screening.possibly_among),
        ("corpus", screening.surely_not_among),
    ):
        monkeypatch.setattr(
            f"chipledger.llm.{module}.{filter_fn.__name__}", partial(filter_fn, words=1)
        )
    texts = [generate_prose(40, seed % 150) for seed in range(190)]
    deduped_rows = rows_of(drop_exact_duplicates(corpus(spark, texts)))
    assert_same_rows(deduped_rows, rows_of(corpus(spark, texts[:150])))


def test_id_filter_accepts_duplicate_unknown_and_wider_typed_ids(spark):
    docs_df = corpus(spark, ["a", "b", "c"], (0, "a"), (1, "b"), (None, "d"))
    int_id_docs_df = docs_df.withColumn("doc_id", docs_df["doc_id"].cast("int"))
    selected_ids_df = corpus(
        spark, [], *((doc_id, "") for doc_id in (0, 2, 2, 9, None))
    )
    assert sorted(
        row["text"] for row in rows_of(only(int_id_docs_df, selected_ids_df))
    ) == ["a", "c"]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(drop_exact_duplicates(corpus(spark, []))) == []


def test_job_matches_equivalent_sql(spark, medium_dir):
    assert_matches_sql(spark, find_exact_copies, medium_dir)
