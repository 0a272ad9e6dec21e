"""Test decontamination against a brute-force comparison of document and benchmark item windows."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from chipledger.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    find_benchmark_leaks,
)
from chipledger.llm.spaced_seeds import SeedFamily
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe, rows_of

pytestmark = pytest.mark.usefixtures("without_python")


def make_benchmark_df(spark, texts, *extra_rows):
    return with_conflicting_columns(
        create_dataframe(
            spark, "item_id long, text string", [*enumerate(texts), *extra_rows]
        )
    )


def reference_window_matches(texts, items):
    positions_by_alignment = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            window = min(len(item), 13)
            for doc_pos in range(len(words) - window + 1):
                for item_pos in range(len(item) - window + 1):
                    matched = {
                        doc_pos + i
                        for i in range(window)
                        if words[doc_pos + i] == item[item_pos + i]
                    }
                    if len(matched) >= (11 if window == 13 else window - (window >= 8)):
                        positions_by_alignment[
                            doc_id, item_id, doc_pos - item_pos
                        ] |= matched
    columns = (
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        "item_word",
        "matched_words",
    )
    return [
        dict(
            zip(
                columns,
                (
                    doc_id,
                    item_id,
                    min(positions),
                    max(positions),
                    min(positions) - diagonal,
                    len(positions),
                ),
            )
        )
        for (doc_id, item_id, diagonal), positions in positions_by_alignment.items()
    ]


@pytest.mark.parametrize("sieve_words", [1, 1 << 20])
def test_overlaps_match_brute_force_reference(spark, as_on_a_cluster, sieve_words):
    rng = random.Random(1)
    items = [" ".join(rng.choices("ab", k=size)) for size in (*range(1, 15), 30, 75)]
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    docs_df = corpus(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    expected = reference_window_matches(texts, items)
    assert len(expected) > 100
    overlaps_df = find_benchmark_overlaps(
        docs_df, benchmark_df, sieve_words=sieve_words
    )
    assert_same_rows(rows_of(overlaps_df), expected)


def test_tolerates_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ", ".join("x" if n in positions else f"W{n}" for n in range(13))
        for positions in substitutions
    ]
    item = " ".join(f"w{n}" for n in range(13))
    overlaps_df = find_benchmark_overlaps(
        corpus(spark, texts), make_benchmark_df(spark, [item])
    )
    assert sorted(row["doc_id"] for row in rows_of(overlaps_df)) == list(range(78))


def test_detects_short_and_unspaced_items(spark):
    items = [
        generate_prose(7, seed=1),
        generate_prose(12, seed=2),
        "中国的首都是哪座城市？请简要回答。",
    ]
    altered = [" ".join(["x", *item.split()[1:]]) for item in items[:2]]
    texts = [
        f"Q: {items[0]}?",
        altered[1],
        f"问题{items[2]}答案",
        altered[0],
        "中国的城市",
    ]
    overlaps = rows_of(
        find_benchmark_overlaps(corpus(spark, texts), make_benchmark_df(spark, items))
    )
    assert sorted((row["doc_id"], row["item_id"]) for row in overlaps) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_repetitive_text_overlaps_at_every_alignment(spark):
    overlaps_df = find_benchmark_overlaps(
        corpus(spark, ["0 " * 20_000]), make_benchmark_df(spark, ["0 " * 200])
    )
    lengths = sorted(row["matched_words"] for row in rows_of(overlaps_df))
    assert lengths == sorted([*range(13, 200)] * 2 + [200] * 19_801)


def test_common_item_prefix_does_not_count_as_overlap(spark):
    prefix = "which one of the following statements is true"
    items = [f"{prefix} {' '.join(f'w{n}x{k}' for k in range(9))}" for n in range(5000)]
    texts = [
        items[77],
        *(f"{prefix} {generate_prose(20, seed)}" for seed in range(200)),
    ]
    [overlap] = rows_of(
        find_benchmark_overlaps(corpus(spark, texts), make_benchmark_df(spark, items))
    )
    assert (overlap["doc_id"], overlap["item_id"], overlap["matched_words"]) == (
        0,
        77,
        17,
    )


def test_rejects_seed_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("11111111",))


def test_drops_contaminated_documents_and_keeps_clean_ones(spark):
    item = generate_prose(20, seed=1)
    null_id_item = generate_prose(20, seed=2)
    rows_to_drop = [
        (7, f"{generate_prose(30_000, seed=3)} {item}"),
        (8, null_id_item),
        (8, null_id_item),
        (None, "no id"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [item, None, ""], (0, item), (None, null_id_item)
    )
    clean_df = drop_contaminated(
        corpus(spark, EDGE_CASE_TEXTS, *rows_to_drop), benchmark_df
    )
    assert_same_rows(rows_of(clean_df), rows_of(corpus(spark, EDGE_CASE_TEXTS)))


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    texts = [generate_prose(20, seed=1)]
    assert (
        rows_of(
            find_benchmark_overlaps(corpus(spark, []), make_benchmark_df(spark, texts))
        )
        == []
    )
    assert (
        rows_of(
            find_benchmark_overlaps(corpus(spark, texts), make_benchmark_df(spark, []))
        )
        == []
    )


def test_job_matches_equivalent_sql(spark, medium_dir):
    assert_matches_sql(spark, find_benchmark_leaks, medium_dir)
