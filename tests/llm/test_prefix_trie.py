"""Tests for the prefix trie on synthetic conversations, checked against a dict-based reference."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.llm.double_array import DoubleArray
from chipledger.llm.prefix_trie import (
    describe_nodes,
    find_shared_prefixes,
    build_prefix_trie,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, load_rows, rows_of


def reference_trie_nodes(conversations):
    """Return the expected trie nodes for a mapping of `conv_id` to (role, text) turns."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    parents = [prefix[:-1] for prefix in conv_ids_by_prefix if prefix]
    rows = []
    for prefix, ids in conv_ids_by_prefix.items():
        subtree = [
            other for other in conv_ids_by_prefix if other[: len(prefix)] == prefix
        ]
        terminal_ids = ",".join(
            str(id_) for id_ in ids if len(conversations[id_]) == len(prefix)
        )
        rows.append(
            {
                "conv_id": ids[0],
                "depth": len(prefix),
                "parent_conv_id": (
                    conv_ids_by_prefix[prefix[:-1]][0] if prefix else None
                ),
                "n_convs": len(ids),
                "n_children": parents.count(prefix),
                "n_leaves": len(set(subtree) - set(parents)),
                "saved_tokens": sum(
                    (len(conv_ids_by_prefix[n]) - 1) * len(n[-1][1])
                    for n in subtree
                    if n
                ),
                "ends_sha256": sha256(terminal_ids.encode()).hexdigest(),
            }
        )
    return rows


def make_turns_df(spark, conversations, *extra_rows):
    rows = [
        (id_, 10 * n, *turn)
        for id_, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ddl = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_dataframe(spark, ddl, [*rows, *extra_rows])
    ).withColumn("step", F.lit("other"))


@given(
    st.lists(st.lists(st.integers(0, 30), max_size=5)),
    st.lists(st.integers(0, 40), max_size=6),
)
def test_double_array_contains_exactly_the_inserted_paths(paths, query_path):
    trie = DoubleArray(paths)
    prefixes = {(), *(tuple(path[: n + 1]) for path in paths for n in range(len(path)))}
    assert len({list(trie.walk(prefix))[len(prefix)] for prefix in prefixes}) == len(
        prefixes
    )
    matched_depths = [
        n for n in range(len(query_path) + 1) if tuple(query_path[:n]) in prefixes
    ]
    assert len(list(trie.walk(query_path))) == len(matched_depths)


def test_double_array_is_densely_packed():
    rng = random.Random(1)
    paths = [(rng.randrange(300), *rng.sample(range(20_000), 4)) for _ in range(5000)]
    nodes = {path[:depth] for path in paths for depth in range(6)}
    assert len(DoubleArray(paths).check) < 2 * len(nodes)


@pytest.mark.parametrize("turns_per_shard", [1, 3, 17, 50_000])
def test_nodes_are_independent_of_shard_size(spark, as_on_a_cluster, turns_per_shard):
    rng = random.Random(turns_per_shard)
    sample_turns = [
        ("user", "hi"),
        ("use", "rhi"),
        ("user", "Hi"),
        (None, "né🙂"),
        ("", "né🙂"),
    ]
    ids = rng.sample(range(-50, 5000), 400)
    conversations = {
        id_: rng.choices(sample_turns, k=rng.randrange(7)) for id_ in ids[:250]
    }
    conversations |= dict.fromkeys(ids[250:], sample_turns[:3])
    conversations |= {
        2**63 - 1 - n: [("user", text)] for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    conv_ids_df = create_dataframe(
        spark, "conv_id long", [(id_,) for id_ in (*conversations, None)]
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations),
        conv_ids_df,
        turns_per_shard=turns_per_shard,
    )
    assert_same_rows(rows_of(describe_nodes(trie)), reference_trie_nodes(conversations))
    assert max(len(row["conv_ids"]) for row in rows_of(trie.endings)) <= turns_per_shard


@pytest.mark.parametrize("turns_per_shard", [1000, 50_000])
def test_long_conversation_is_not_truncated(spark, turns_per_shard):
    long_conv = [("user", f"{n:05}") for n in range(20_000)]
    turns_df = make_turns_df(
        spark, {1: long_conv, 2: [*long_conv, ("user", "bye")], 3: long_conv[:5]}
    )
    nodes_df = build_prefix_trie(turns_df, turns_per_shard=turns_per_shard).nodes
    [root], [leaf] = (
        rows_of(nodes_df.where(nodes_df.depth == depth)) for depth in (0, 20_001)
    )
    assert (root["n_leaves"], root["saved_tokens"]) == (1, 5 * 20_005)
    assert (leaf["conv_id"], leaf["parent_conv_id"], leaf["n_convs"]) == (2, 1, 1)


def test_handles_null_turn_numbers_ties_and_duplicates(spark):
    turn_one = ("user", "one")
    turn_two = ("user", "two")
    tied_rows = [
        (id_, 5, *turn)
        for id_, turns in ((3, [turn_one, turn_two]), (4, [turn_two, turn_one]))
        for turn in turns
    ]
    edge_case_rows = [
        (2, 0, *turn_one),
        (2, 0, *turn_one),
        (2, None, "system", "first"),
        (None, 0, *turn_two),
    ]
    trie = build_prefix_trie(
        make_turns_df(
            spark,
            {1: [("system", "first"), turn_one, turn_one]},
            *edge_case_rows,
            *tied_rows,
        )
    )
    conv_counts = {
        (row["conv_id"], row["depth"]): row["n_convs"] for row in rows_of(trie.nodes)
    }
    assert conv_counts == {
        (1, 0): 4,
        (1, 1): 2,
        (1, 2): 2,
        (1, 3): 2,
        (3, 1): 2,
        (3, 2): 2,
    }


def test_supports_custom_token_counter(spark):
    turns_df = make_turns_df(spark, dict.fromkeys(range(3), [("user", "two words")]))
    nodes_df = build_prefix_trie(
        turns_df, tokens=lambda text: F.size(F.split(text, " "))
    ).nodes
    assert [row["saved_tokens"] for row in rows_of(nodes_df)] == [4, 4]


def test_empty_input_returns_no_nodes(spark):
    assert rows_of(describe_nodes(build_prefix_trie(make_turns_df(spark, {})))) == []


def test_job_matches_reference(spark, medium_dir):
    conversations = defaultdict(list)
    for row in sorted(
        load_rows(medium_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        rows_of(find_shared_prefixes(spark, medium_dir)),
        reference_trie_nodes(conversations),
    )
