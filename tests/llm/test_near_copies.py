"""Test the Jaccard similarity join and its index against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chipledger.llm import near_copies
from chipledger.llm.near_copies import (
    drop_near_duplicates,
    find_near_copies,
    group_near_duplicates,
)
from chipledger.llm.skipping_index import SkippingIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    generate_words,
    generate_prose,
)
from tests.one_by_one import find_connected_components
from tests.support import assert_same_rows, rows_of


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def reference_near_dedup(texts, width, threshold):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles[i]),
            "component_id": min(component),
            "n_links": sum(i in edge for edge in edges),
        }
        for component in find_connected_components(ids, edges)
        for i in component
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts by replacing, inserting or deleting a word in an earlier text."""
    rng = random.Random(seed)
    footer = generate_words(12, seed=99)
    texts = [
        generate_words(size, seed=size) + footer for size in (1, 5, 30, 60, 61, 150)
    ]
    for i in range(200):
        words = [*rng.choice(texts)]
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{i}"] * rng.randrange(2)
        texts.append(words)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=30),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_index_matches_brute_force_similarity_search(sets, threshold):
    index = SkippingIndex([np.array(sorted(tokens)) for tokens in sets])
    matches = index.similar_sets(np.ones(len(sets), bool), threshold)
    assert {set_id: neighbors.tolist() for set_id, neighbors in matches} == {
        set_id: [
            n
            for n, candidate in enumerate(sets)
            if is_similar(query, candidate, threshold)
        ]
        for set_id, query in enumerate(sets)
    }


def test_positional_filter_prunes_candidates():
    # Each set has two unique tokens, so any pair first matches at the last prefix position.
    index = SkippingIndex(
        [np.array([*range(8), token, token + 1]) for token in (10, 20, 30)]
    )
    assert index.candidates(0, Fraction(4, 5)).tolist() == [0]


def test_derives_results_for_similar_sets_without_probing(monkeypatch):
    index = SkippingIndex([np.array([*range(50), 100 + n]) for n in range(40)])
    probed_ids, original_probe = [], index.probe
    monkeypatch.setattr(
        index,
        "probe",
        lambda n, threshold: probed_ids.append(n) or original_probe(n, threshold),
    )
    matches = dict(index.similar_sets(np.ones(40, bool), Fraction(9, 10)))
    assert [len(neighbors) for neighbors in matches.values()] == [40] * 40
    assert set(probed_ids) == {0}


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(3, "0.9", 400_000), (5, "0.8", 900), (1, "0.5", 3000)],
)
def test_components_and_link_counts_match_reference(
    spark, width, threshold, block_shingles
):
    long_text = generate_prose(20_000, seed=3)
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "É",
        "é",
    ]
    texts += [long_text, long_text + " more"]
    args = corpus(spark, texts), width, float(threshold), block_shingles
    expected = reference_near_dedup(texts, width, Fraction(threshold))
    assert_same_rows(rows_of(group_near_duplicates(*args, count_links=True)), expected)
    for row in expected:
        del row["n_links"]
    assert_same_rows(rows_of(group_near_duplicates(*args)), expected)


def test_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_search = near_copies._searched

    def search_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_search(tiles_df, *args)

    monkeypatch.setattr(near_copies, "_searched", search_spy)
    text = generate_prose(40, seed=1)
    docs_df = corpus(spark, [f"{text} end{n}" for n in range(3000)])
    rows_by_id = collect_by_doc_id(
        group_near_duplicates(docs_df, 3, 0.9, block_shingles=2000)
    )
    assert len(rows_by_id) == 3000 and {
        row["component_id"] for row in rows_by_id.values()
    } == {0}
    assert sum(row_counts) <= 2 * 3000


def test_similarity_threshold_is_inclusive(spark, as_on_a_cluster):
    words = [f"w{n}" for n in range(12)]
    docs_df = corpus(spark, [" ".join(words[:count]) for count in (12, 11, 10)])
    rows_by_id = collect_by_doc_id(group_near_duplicates(docs_df, 3, 0.9))
    assert [rows_by_id[doc_id]["component_id"] for doc_id in range(3)] == [0, 0, 2]


def test_keeps_one_complete_row_per_duplicate_group(spark):
    text = generate_prose(200, seed=1)
    other = generate_prose(200, seed=2)
    docs_df = corpus(
        spark, [text, other, None, text + " end"], (1, other), (None, "no id")
    )
    assert_same_rows(
        rows_of(drop_near_duplicates(docs_df)),
        rows_of(corpus(spark, [text, other, None])),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(group_near_duplicates(corpus(spark, []))) == []


def test_job_matches_equivalent_sql(spark, medium_dir):
    assert_matches_sql(spark, find_near_copies, medium_dir)
