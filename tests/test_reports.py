"""Report tests beyond the SQL comparison: ordering, non-default arguments, views and saved output."""

from datetime import date

import pytest

from chipledger.jobs import all_jobs
from chipledger.plans.changes.updates import update_chips_by_key
from chipledger.plans.reports import ages, counts, listings, pets, suite
from tests.rows import TODAY, change, chip, days_ago, pet
from tests.support import assert_same_rows, rows_of, collect_as_dict


def implant_date_desc_key(row: dict) -> int:
    return -row["implanted_on"].toordinal()


def test_site_counts_sum_to_total_for_custom_date_and_species(spark, medium_dir):
    kwargs = {"as_of": date(2020, 2, 29), "species": "EQUIDOS", "months": 3}
    [total] = rows_of(counts.species_count(spark, medium_dir, **kwargs))
    per_site = rows_of(counts.species_count_by_site(spark, medium_dir, **kwargs))
    assert sum(row["implants"] for row in per_site) == total["implants"] > 0


@pytest.mark.parametrize(("youngest", "oldest"), [(95, 105), (-1, 0), (260, 260)])
def test_age_range_filter_matches_date_range_filter(
    spark, awkward_dir, youngest, oldest
):
    by_age = rows_of(ages.implanted_in_age_range(spark, awkward_dir, youngest, oldest))
    by_date = rows_of(ages.implanted_in_date_band(spark, awkward_dir, youngest, oldest))
    assert by_age
    assert_same_rows(by_date, by_age)


# These SQL injection payloads are synthetic test data.
@pytest.mark.parametrize(
    "name", ["x' OR '1'='1", "%", "Z_v", "'; DROP TABLE pets; --", "\\", "${a}"]
)
def test_name_lookup_treats_input_as_literal(spark, data_of, name):
    data_dir = data_of(pets=[pet(1, name="Zuv"), pet(2, name=name)])
    assert collect_as_dict(
        pets.find_pets_by_name(spark, data_dir, name), "id", "asked"
    ) == {2: name}


def test_name_lookup_returns_matches_per_search_term(spark, data_of):
    data_dir = data_of(pets=[pet(1, name="Zúv")])
    matches_df = pets.find_pets_by_name(
        spark, data_dir, ["zuv", "ZUV ", "zuv", "other"]
    )
    assert collect_as_dict(matches_df, "asked", "id") == {"zuv": 1, "ZUV ": 1}
    assert rows_of(pets.find_pets_by_name(spark, data_dir, [])) == []


def test_pagination_returns_each_row_once_in_order(spark, as_on_a_cluster, medium_dir):
    page_specs = [(0, 700), (700, 700), (1_400, 9_000), (10_400, 9_000)]
    pages = [
        listings.implant_listing_page(spark, medium_dir, offset, limit)
        for offset, limit in page_specs
    ]
    rows = [row for page in pages for row in rows_of(page)]
    assert [row["line_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        len({row["pet_id"] for row in rows})
        == pets.pets_with_chip(spark, medium_dir).count()
    )
    sort_keys = [
        (-(row["implanted_on"] or date.min).toordinal(), row["chip_id"]) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_suite_output_matches_individual_reports(spark, small_dir, awkward_dir, target):
    suite.run_report_suite(spark, small_dir, days_ago(400), target)
    suite.run_report_suite(spark, awkward_dir, TODAY, target)
    suite.run_report_suite(spark, small_dir, TODAY, target)
    reports = suite.read_reports(spark, target, TODAY)
    assert len(reports) == 13
    for name, report_df in reports.items():
        kwargs = {"letters": "BCD"} if name == "name_initials_count" else {}
        assert_same_rows(
            rows_of(report_df), rows_of(all_jobs()[name](spark, small_dir, **kwargs))
        )
    earlier_df = suite.read_reports(spark, target, days_ago(400))["species_count"]
    assert rows_of(earlier_df) == rows_of(
        counts.species_count(spark, small_dir, days_ago(400))
    )
