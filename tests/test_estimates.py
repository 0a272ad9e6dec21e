"""Tests that sketch estimates stay within their error bounds and spelling clusters are complete."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from chipledger.plans.insights.estimates import (
    approx_frequent_pet_names,
    approx_implant_age_quantiles,
)
from chipledger.plans.insights.sites import approx_owners_by_site_year
from chipledger.plans.insights.spellings import owner_spelling_clusters
from chipledger.plans.validation.profiles import approx_column_profile
from tests import one_by_one
from tests.rows import pet
from tests.support import (
    assert_same_rows,
    load_implants,
    load_rows,
    normalize_text,
    rows_of,
    collect_as_dict,
)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_profile_is_within_tolerance(spark, any_dir):
    tables = {
        name: load_rows(any_dir, name) for name in ("chips", "pets", "registry_changes")
    }
    profile = rows_of(approx_column_profile(spark, any_dir))
    assert len(profile) == 24
    for stats in profile:
        values = [row[stats["column_name"]] for row in tables[stats["table_name"]]]
        assert (stats["row_count"], stats["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert is_close(stats["distinct_estimate"], len(set(values) - {None}))


def test_approx_owner_counts_are_within_tolerance(spark, any_dir):
    dated_implants = [row for row in load_implants(any_dir) if row["implanted_on"]]
    canonical_sites = {}
    for site in sorted({row["site"] for row in dated_implants} - {None}):
        canonical_sites.setdefault(normalize_text(site), site)
    owners_by_group = defaultdict(list, {("total", None, None): []})
    for row in dated_implants:
        site = canonical_sites.get(normalize_text(row["site"]))
        year = row["implanted_on"].year
        for key in (
            ("site_year", site, year),
            ("site", site, None),
            ("total", None, None),
        ):
            owners_by_group[key].append(normalize_text(row["owner"]))

    for stats in rows_of(approx_owners_by_site_year(spark, any_dir)):
        owners = owners_by_group.pop((stats["grain"], stats["site"], stats["year"]))
        assert stats["implants"] == len(owners)
        assert is_close(stats["owners_estimate"], len(set(owners)))
    assert not owners_by_group


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    implants_by_species = defaultdict(list)
    for row in load_implants(any_dir):
        if row["gap"] is not None:
            implants_by_species[normalize_text(row["species"])].append(row)

    for stats in rows_of(approx_implant_age_quantiles(spark, any_dir)):
        implants = implants_by_species.pop(normalize_text(stats["species"]))
        ages = sorted(row["gap"] for row in implants)
        assert (stats["species"], stats["implants"]) == (
            min(r["species"] for r in implants),
            len(ages),
        )
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert stats[name] in ages
            assert bisect_left(ages, stats[name]) <= (quantile + 0.005) * len(ages)
            assert bisect_right(ages, stats[name]) >= (quantile - 0.005) * len(ages)
    assert not implants_by_species


def assert_popular_names(spark, data_dir):
    exact_counts = Counter(
        normalize_text(row["name"]) for row in load_rows(data_dir, "pets")
    )
    estimates = collect_as_dict(
        approx_frequent_pet_names(spark, data_dir), "plain_name", "pets_estimate"
    )
    assert estimates.keys() >= {
        name
        for name in exact_counts
        if exact_counts[name] >= 0.01 * exact_counts.total()
    }
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.005 * exact_counts.total()
        assert abs(estimate - exact_counts[name]) <= 0.002 * exact_counts.total()


def test_approx_frequent_names_are_within_tolerance(spark, any_dir):
    assert_popular_names(spark, any_dir)


def test_approx_frequent_names_when_cardinality_exceeds_sketch_capacity(spark, data_of):
    names = [
        {0: "common", 1: "common", 2: "rare"}.get(n % 200, f"only {n}")
        for n in range(20_000)
    ]
    assert_popular_names(
        spark, data_of(pets=[pet(n, name=name) for n, name in enumerate(names)])
    )


def test_spelling_clusters_match_all_pairs_reference(
    spark, small_dir, awkward_dir, empty_dir
):
    for data_dir in (small_dir, awkward_dir, empty_dir):
        actual = rows_of(owner_spelling_clusters(spark, data_dir))
        assert_same_rows(actual, one_by_one.expected_spelling_clusters(data_dir))
