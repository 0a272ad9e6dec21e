"""Tests for sharding invariants and shard balance."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chipledger.llm.sharding import (
    BYTES_TOLERANCE,
    assign_shards,
    place_by_dot_product,
    shard_documents,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, corpus
from tests.support import assert_same_rows, load_rows, rows_of


def assert_valid(assignments, texts):
    assert assignments.keys() == texts.keys()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for doc_id, row in sorted(assignments.items()):
        encoded = (texts[doc_id] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
        )
        shards_by_text[encoded].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def compute_shard_skew(assignments, metric=None):
    """Return the ratio of max to mean shard load, measured by `metric` or by row count."""
    loads = Counter()
    for row in assignments.values():
        loads[row["shard"]] += row.get(metric, 1)
    return max(loads.values()) * len(loads) / loads.total()


def generate_mixed_texts(count):
    """Generate texts of either long or short words, so byte size does not track token count."""
    rng = random.Random(1)
    words = [" a", " " + "b" * 30]
    return [str(n) + rng.choice(words) * rng.randrange(40) for n in range(count)]


def test_assigns_groups_to_shards_with_matching_capacity():
    capacity = np.array([[1.0, 0.1, 0.1], [0.1, 1.0, 0.1], [0.1, 0.1, 1.0]])
    demands = np.array([[0.0, 0.0, 0.9], [0.9, 0.0, 0.0], [0.0, 0.9, 0.0]])
    assert place_by_dot_product(demands, capacity).tolist() == [2, 0, 1]
    assert np.allclose(capacity, 0.1)


def test_placement_matches_greedy_reference():
    def weighted_dot(demand, capacity):
        return sum(
            w * required * max(free, 0)
            for w, required, free in zip((4, 1, 1), demand, capacity)
        )

    rng = random.Random(1)
    demands = [
        [1, 0, 9000],
        *([rng.randrange(1, 60) for _ in range(3)] for _ in range(400)),
    ]
    capacities = [
        [sum(dim_demands) // 7 for dim_demands in zip(*demands)] for _ in range(7)
    ]
    actual = place_by_dot_product(np.array(demands, float), np.array(capacities, float))
    tolerance = BYTES_TOLERANCE * sum(demand[0] for demand in demands) / 7
    for group_idx, demand in sorted(
        enumerate(demands), key=lambda pair: -weighted_dot(pair[1], pair[1])
    ):
        free_bytes = [capacity[0] for capacity in capacities]
        deficit = sum(free - tolerance for free in free_bytes if free > tolerance)
        min_free = (
            tolerance
            if deficit > sum(free_bytes) - demand[0]
            else demand[0] - tolerance
        )
        candidates = [
            n
            for n, free in enumerate(free_bytes)
            if free >= min_free or free == max(free_bytes)
        ]
        best_shard = max(candidates, key=lambda n: weighted_dot(demand, capacities[n]))
        capacities[best_shard] = [
            free - required for free, required in zip(capacities[best_shard], demand)
        ]
        assert actual[group_idx] == best_shard


@pytest.mark.parametrize("nulls", [100, 300, 5000])
def test_null_texts_do_not_skew_shard_sizes(spark, medium_dir, nulls):
    texts = [row["text"] for row in load_rows(medium_dir, "documents")] + [None] * nulls
    shards = assign_shards(corpus(spark, texts)).groupBy("shard").sum("size").collect()
    sizes = np.array([size for _, size in shards])
    assert len(sizes) == 16 and np.abs(sizes / sizes.mean() - 1).max() < 0.02


def test_multi_lane_assignment_is_balanced_and_deterministic(spark, as_on_a_cluster):
    texts = generate_mixed_texts(6000)
    assignments = collect_by_doc_id(
        assign_shards(corpus(spark, texts), 4, groups_per_lane=500)
    )
    assert_valid(assignments, dict(enumerate(texts)))
    assert (
        max(
            compute_shard_skew(assignments, metric)
            for metric in ("size", "n_tokens", None)
        )
        < 1.01
    )
    rerun_df = assign_shards(
        corpus(spark, texts).repartition(3), 4, groups_per_lane=500
    )
    assert collect_by_doc_id(rerun_df) == assignments


def test_heavily_duplicated_text_stays_in_one_shard(spark):
    texts = [*generate_mixed_texts(2000), *["a much copied text"] * 1000]
    assignments = collect_by_doc_id(assign_shards(corpus(spark, texts), 8))
    assert_valid(assignments, dict(enumerate(texts)))
    assert compute_shard_skew(assignments, "size") < 1.02


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs_df = corpus(spark, EDGE_CASE_TEXTS, (3, "x"), (None, "no id"))
    assignments_df = assign_shards(docs_df)
    assert_valid(collect_by_doc_id(assignments_df), dict(enumerate(EDGE_CASE_TEXTS)))

    write_shards(docs_df, assignments_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        rows_of(written_df.select("document.*")),
        rows_of(corpus(spark, EDGE_CASE_TEXTS)),
    )
    locations_df = written_df.select("document.doc_id", "shard", "slot")
    assert collect_by_doc_id(locations_df) == collect_by_doc_id(
        assignments_df.select(locations_df.columns)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(assign_shards(corpus(spark, []))) == []


def test_job_produces_sixteen_balanced_shards(spark, medium_dir):
    assignments = collect_by_doc_id(shard_documents(spark, medium_dir))
    assert_valid(
        assignments,
        {row["doc_id"]: row["text"] for row in load_rows(medium_dir, "documents")},
    )
    assert {row["shard"] for row in assignments.values()} == set(range(16))
    assert (
        max(
            compute_shard_skew(assignments, metric)
            for metric in ("size", "n_tokens", None)
        )
        < 1.03
    )
