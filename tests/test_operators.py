"""Compare generic operators with window functions and sequential references on many partitions."""

from itertools import combinations, groupby, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chipledger.operators import cascades
from chipledger.operators.chains import resolve_chains
from chipledger.operators.components import connected_components
from chipledger.operators.grouping import skew_join, with_group_aggregates
from chipledger.operators.inequality import dominated_pairs
from chipledger.operators.links import resolve_link_requests
from chipledger.operators.medians import exact_median
from chipledger.operators.ordering import SortedGroups, numbered, with_group_row_number
from chipledger.operators.screening import (
    flagged_if_among,
    possibly_among,
    surely_not_among,
)
from chipledger.operators.typos import find_one_edit_edges
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    create_dataframe,
    plan_of,
    rows_of,
    collect_as_dict,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about 50% of rows on one key, 20% null keys and mostly null values."""
    rng = Random(0)
    keys = rng.choices(["hot", None, *"abcdefghij"], [50, 20, *[3] * 10], k=2_000)
    rows = [
        (key, id_, id_ if rng.random() < 0.005 else None)
        for id_, key in enumerate(keys)
    ]
    return create_dataframe(
        spark, "key string, id long, value long", rng.sample(rows, len(rows))
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in rows_of(df.groupBy(F.spark_partition_id()).count())
    )


def test_row_numbers_respect_sort_order_and_offset(skewed):
    row_numbers = collect_as_dict(
        numbered(skewed, "n", [F.desc("id")], after=100), "id", "n"
    )
    assert row_numbers == {id_: 2_100 - id_ for id_ in range(2_000)}


def test_unordered_row_numbers_are_unique_for_duplicates(skewed):
    duplicates_df = skewed.select("key").repartition(5).where(F.col("key").isNotNull())
    row_numbers = [row["n"] for row in rows_of(numbered(duplicates_df, "n"))]
    assert sorted(row_numbers) == list(range(1, duplicates_df.count() + 1))


def test_sorted_groups_match_window_functions(skewed):
    actual_df = (
        SortedGroups.of(skewed, ["key"], ["id"])
        .with_previous("before", F.col("value"))
        .with_next("after", F.col("value"))
        .where(F.col("id") % 3 > 0)
        .with_number("n")
        .rows()
    )
    window = Window.partitionBy("key").orderBy("id")
    prev_value = F.last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first("value", True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    expected_df = (
        skewed.withColumns({"before": prev_value, "after": next_value})
        .where(F.col("id") % 3 > 0)
        .withColumn("n", F.row_number().over(window))
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_group_row_number_matches_window_function(skewed):
    actual_df = with_group_row_number(
        skewed.union(skewed), "n", ["key"], [F.desc("id")]
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    assert_same_rows(rows_of(actual_df), rows_of(skewed.withColumn("n", row_number)))
    assert (
        max_partition_rows(actual_df.where("n > 0"))
        < skewed.where("key = 'hot'").count()
    )


def test_small_groups_are_numbered_in_one_shuffle(spark):
    small_groups_df = spark.range(3_000).selectExpr("id DIV 3 AS key", "id")
    actual_df = with_group_row_number(small_groups_df, "n", ["key"], ["id"])
    assert plan_of(actual_df).count("Exchange ") == 1
    assert collect_as_dict(actual_df, "id", "n") == {
        id_: id_ % 3 + 1 for id_ in range(3_000)
    }


def test_group_aggregates_match_window_functions(skewed):
    aggs = {"size": F.count("*"), "top": F.max("value")}
    window_aggs = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()
    }
    assert_same_rows(
        rows_of(with_group_aggregates(skewed, ["key"], aggs, spread_by=["id"])),
        rows_of(skewed.where(F.col("key").isNotNull()).withColumns(window_aggs)),
    )


def test_single_group_is_distributed_across_partitions(spark, with_settings):
    hot_key_df = spark.range(20_000).withColumn("key", (F.col("id") < 0).cast("int"))
    with with_settings({"spark.sql.shuffle.partitions": "32"}):
        ranked_df = SortedGroups.of(hot_key_df, ["key"], ["id"]).with_number("n").rows()
        counts_df = with_group_aggregates(
            hot_key_df, ["key"], {"n": F.count("*")}, spread_by=["id"]
        )
        for df in (ranked_df, counts_df):
            assert max_partition_rows(df.where(F.col("n") > 0)) < 5_000


def test_salt_count_scales_with_shuffle_partitions(spark, with_settings):
    skewed_df = spark.range(0, 6_000, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 3_000, 1, 1).selectExpr("id AS key", "2 * id AS twice")
    with with_settings({"spark.sql.shuffle.partitions": "150"}):
        joined_df = skew_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        actual = rows_of(joined_df.withColumn("task", F.spark_partition_id()))
    assert len({row["task"] for row in actual if row["key"] == -1}) > 90
    assert_same_rows(
        [{name: row[name] for name in joined_df.columns} for row in actual],
        rows_of(skewed_df.join(lookup_df, "key", "left")),
    )


@pytest.mark.parametrize("different_values", [2, 7, 2_000])
def test_exact_median(skewed, different_values):
    values_df = skewed.withColumn("id", F.col("id") % different_values)
    actual = collect_as_dict(exact_median(values_df, ["key"], "id"), "key", "median")
    rows = sorted(rows_of(values_df), key=lambda row: str(row["key"]))
    groups = groupby(rows, key=lambda row: row["key"])
    assert actual == {key: median(row["id"] for row in group) for key, group in groups}


def grant_claims_sequentially(claims: list[tuple], owners: dict) -> dict:
    granted = {}
    for request, rows in groupby(sorted(claims), key=lambda claim: claim[0]):
        requested = {resource: release for _, resource, release in rows}
        if all(
            (resource in owners) == release for resource, release in requested.items()
        ):
            previous_owners = [
                owners.pop(resource)
                for resource, release in requested.items()
                if release
            ]
            granted[request] = previous_owners[0] if previous_owners else request
            owners.update(
                {r: granted[request] for r, release in requested.items() if not release}
            )
    return granted


def random_moves(rng: Random) -> list[tuple]:
    pairs = enumerate(rng.sample(range(80), 2) for _ in range(150))
    return [
        (request, id_, id_ == pair[0])
        for request, pair in pairs
        for id_ in pair[: 1 + (request % 9 > 0)]
    ]


CLAIM_CASES = {
    "chain of overlaps": [
        (n, 100 + n + step, False) for n in range(100) for step in (0, 1)
    ],
    "requests larger than a block": [
        *((n, 100 + r, False) for n in (1, 2) for r in range(n, 150 + n)),
        *[(3, 251, False), (4, 120, False), (5, 251, False)],
    ],
    "one resource wanted by all": [
        (n, r, False) for n in range(150) for r in (99, 100 + n // 2)
    ],
    "moves back and forth": [
        (n, r, r == (1, 99)[n % 2]) for n in range(90) for r in (1, 99)
    ],
    **{f"random moves {seed}": random_moves(Random(seed)) for seed in range(3)},
}


@pytest.mark.parametrize("rows_per_block", [90, 10_000])
@pytest.mark.parametrize("children", [6, 60, 900])
def test_link_resolution_matches_sequential_reference(spark, children, rows_per_block):
    rng, parents = Random(children), range(children)
    choices = [None, -1, *parents]
    links = {child: rng.choice(choices) for child in range(children)}
    requests = [
        (n, rng.randrange(children - 1), rng.choice(choices)) for n in range(250)
    ]
    schema = "request long, child long, parent long, exists boolean"
    results_df = resolve_link_requests(
        create_dataframe(
            spark, schema, [(*request, request[2] in parents) for request in requests]
        ),
        create_dataframe(spark, "child long, parent long", list(links.items())),
        rows_per_block,
    )
    expected = one_by_one.apply_link_requests(requests, links, parents)
    assert collect_as_dict(results_df, "request", "granted") == expected


def group_nodes_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }


@pytest.mark.parametrize("rows_per_block", [25, 10_000])
def test_connected_components(spark, rows_per_block):
    rng = Random(1)
    path = rng.sample(range(200), 200)
    star_edges = [(500, leaf) for leaf in range(501, 600)]
    random_edges = [tuple(rng.sample(range(1_000, 1_300), 2)) for _ in range(150)]
    edges = [*zip(path, path[1:]), *star_edges, *random_edges, (-1, -1)]
    actual_df = connected_components(
        create_dataframe(spark, "a long, b long", edges), rows_per_block
    )
    expected = one_by_one.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        group_nodes_by_label(collect_as_dict(actual_df, "node", "component"))
        == expected
    )


@pytest.mark.parametrize(
    ("alphabet", "lengths"), [("ab", (9, 13)), ("abcdefgh🐾", (1, 5))]
)
def test_one_edit_edges_yield_same_components_as_brute_force(spark, alphabet, lengths):
    rng, min_length = Random(2), lengths[0] + 1
    sizes = [rng.randint(*lengths) for _ in range(600)]
    texts = sorted({"".join(rng.choices(alphabet, k=size)) for size in sizes})
    texts_df = create_dataframe(spark, "id long, text string", list(enumerate(texts)))
    edges_df = find_one_edit_edges(texts_df, min_length)
    ids = range(len(texts))
    all_edges = [
        (a, b)
        for a, b in combinations(
            [id_ for id_ in ids if len(texts[id_]) >= min_length], 2
        )
        if one_by_one.is_one_edit_apart(texts[a], texts[b])
    ]
    actual_edges = [(row["a"], row["b"]) for row in rows_of(edges_df)]
    assert one_by_one.find_connected_components(
        ids, actual_edges
    ) == one_by_one.find_connected_components(ids, all_edges)


def test_dominated_pairs_returns_each_pair_once(spark):
    rng, y_bound = Random(4), 2**40
    points = [
        (
            id_ % 3,
            id_,
            rng.random() < 0.5,
            rng.randint(-9, 9),
            rng.randint(-y_bound, y_bound),
        )
        for id_ in range(150)
    ]
    points_df = create_dataframe(
        spark, "key long, id long, is_high boolean, x long, y long", points
    )
    expected = [
        {"key": low[0], "low_id": low[1], "high_id": high[1]}
        for low, high in product(points, points)
        if low[0] == high[0] and all(a < b for a, b in zip(low[2:], high[2:]))
    ]
    assert_same_rows(rows_of(dominated_pairs(points_df, ["key"], ["x", "y"])), expected)


@pytest.mark.parametrize(("words", "most_kept"), [(1, 10_000), (1_000, 1_100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_kept
):
    codes_df = spark.range(10_000).selectExpr("id", "concat('code-', id) AS code")
    candidates = collect_as_dict(
        possibly_among(codes_df, codes_df.where("id % 10 = 0"), "code", words),
        "id",
        "code",
    )
    assert candidates.keys() >= set(range(0, 10_000, 10))
    assert len(candidates) <= most_kept


def test_bloom_filter_variants_agree_and_preserve_input_columns(spark):
    df = spark.range(2_000).selectExpr("id", "'own' AS _word", "'own' AS _bits")
    filter_args = (df, df.where("id % 10 = 0"), "id")
    flagged_df = flagged_if_among(*filter_args, "passes", words=8)
    for filter_fn, condition in (
        (possibly_among, "passes"),
        (surely_not_among, "NOT passes"),
    ):
        actual = rows_of(filter_fn(*filter_args, words=8))
        assert actual and list(actual[0]) == df.columns
        assert_same_rows(actual, rows_of(flagged_df.where(condition).drop("passes")))


def test_resolves_long_and_merging_chains(spark):
    long_chain = [(n, n + 1 if n < 300 else None, f"step {n}") for n in range(1, 301)]
    steps = [*long_chain, (1_000, 299, "joins"), (2_000, None, "alone")]
    resolved_df = resolve_chains(
        create_dataframe(spark, "step long, next_step long, value string", steps)
    )
    assert {
        row["step"]: (row["hops"], row["value"]) for row in rows_of(resolved_df)
    } == {
        **{n: (301 - n, "step 300") for n in range(1, 301)},
        1_000: (3, "step 300"),
        2_000: (1, "alone"),
    }


def test_species_rekey_cascades_to_breeds(spark):
    species_df = create_dataframe(
        spark, "id long, name string", [(1, "dog"), (2, "cat")]
    )
    breeds_df = create_dataframe(
        spark, "id long, species_id long", [(1, 1), (2, 2), (3, 2), (4, None)]
    )
    id_mapping_df = create_dataframe(
        spark, "old_id long, new_id long", [(1, 2), (2, 1)]
    )
    species_df, breeds_df = cascades.rekey(
        species_df, breeds_df, "species_id", id_mapping_df
    )
    assert collect_as_dict(species_df, "id", "name") == {2: "dog", 1: "cat"}
    assert collect_as_dict(breeds_df, "id", "species_id") == {1: 2, 2: 1, 3: 1, 4: None}
