"""Tests that models beat their baselines on holdout data, are deterministic and handle edge cases."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean, median

import numpy as np
import pytest

from chipledger.plans.models.forecast import forecast_monthly_implants
from chipledger.plans.models.implant_age import estimate_age_at_implant
from chipledger.plans.models.lock_risk import predict_lock_failures
from chipledger.plans.models.segments import segment_repeat_owners
from tests.rows import chip, pet
from tests.support import (
    assert_same_rows,
    load_implants,
    load_rows,
    deduplicate_rows,
    normalize_text,
    rows_of,
    collect_as_dict,
)

MODELS = [
    forecast_monthly_implants,
    estimate_age_at_implant,
    predict_lock_failures,
    segment_repeat_owners,
]
FORECAST_FROM = date(2024, 2, 1)
AGES_FROM = date(2024, 1, 1)
RISKS_FROM = datetime(2024, 8, 28)


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_model_output_is_independent_of_partitioning(spark, medium_dir, request, job):
    expected = sorted(map(str, rows_of(job(spark, medium_dir))))
    request.getfixturevalue("as_on_a_cluster")
    assert sorted(map(str, rows_of(job(spark, medium_dir)))) == expected


def test_forecast_error_is_at_most_half_of_mean_baseline(spark, medium_dir):
    site_names = {
        site["id"]: normalize_text(site["name"])
        for site in load_rows(medium_dir, "sites")
    }
    dated_implants = [row for row in load_implants(medium_dir) if row["implanted_on"]]
    counts = Counter(
        (normalize_text(row["site"]), row["implanted_on"].replace(day=1))
        for row in dated_implants
    )
    train_counts = Counter(
        site for site, month in counts.elements() if month < FORECAST_FROM
    )

    rows = rows_of(forecast_monthly_implants(spark, medium_dir))
    holdout = [row for row in rows if row["actual"] is not None]
    assert (len(rows), len(holdout)) == (4 * 12, 4 * 6)
    for row in holdout:
        assert row["actual"] == counts[site_names[row["site_id"]], row["month_start"]]
    error = sum(abs(row["forecast"] - row["actual"]) for row in holdout)
    baseline_error = sum(
        abs(train_counts[site_names[row["site_id"]]] / 113 - row["actual"])
        for row in holdout
    )
    assert error <= baseline_error / 2


def test_holdout_data_does_not_leak_into_forecast(spark, small_dir, data_of):
    chips, pets, sites = (
        load_rows(small_dir, name) for name in ("chips", "pets", "sites")
    )
    train_chips = [
        row for row in chips if (row["implanted_on"] or date.max) < FORECAST_FROM
    ]
    data_dirs = (small_dir, data_of(chips=train_chips, pets=pets, sites=sites))
    forecasts = [
        forecast_monthly_implants(spark, data_dir).drop("actual")
        for data_dir in data_dirs
    ]
    assert_same_rows(*map(rows_of, forecasts))


def test_forecasts_are_finite_and_non_negative(spark, any_dir):
    rows = rows_of(forecast_monthly_implants(spark, any_dir))
    assert len(rows) == 12 * len(load_rows(any_dir, "sites"))
    assert all(0 <= row["forecast"] < math.inf for row in rows)


def test_age_predictions_beat_median_baseline(spark, medium_dir):
    typical_ages = range(60, 260)
    implants = [row for row in load_implants(medium_dir) if row["gap"] in typical_ages]
    train_median = median(
        row["gap"] for row in implants if row["implanted_on"] < AGES_FROM
    )
    rows = rows_of(
        estimate_age_at_implant(spark, medium_dir).where("gap_days BETWEEN 60 AND 259")
    )
    mae = mean(abs(row["predicted_gap"] - row["gap_days"]) for row in rows)
    assert mae <= 0.7 * mean(abs(train_median - row["gap_days"]) for row in rows)


def test_identical_features_get_same_age_within_typical_range(spark, any_dir):
    expected_implants = {
        row["pet_id"]: row
        for row in load_implants(any_dir)
        if row["implanted_on"]
        and (row["implanted_on"] >= AGES_FROM or row["gap"] is None)
    }
    predictions = defaultdict(set)
    for row in rows_of(estimate_age_at_implant(spark, any_dir)):
        implant, days = expected_implants.pop(row["pet_id"]), row["predicted_gap"]
        assert 60 <= days <= 259 and row["gap_days"] == implant["gap"]
        assert (implant["implanted_on"] - row["estimated_born_on"]).days == days
        predictions[
            tuple(normalize_text(implant[c]) for c in ("species", "breed", "site"))
        ].add(days)
    assert not expected_implants
    assert all(len(days) == 1 for days in predictions.values())


def test_lock_risk_meets_auc_threshold(spark, medium_dir):
    rows = rows_of(predict_lock_failures(spark, medium_dir))
    success_risks = sorted(row["risk"] for row in rows if not row["failed"])
    failure_risks = [row["risk"] for row in rows if row["failed"]]
    mean_rank = mean(
        (bisect_left(success_risks, risk) + bisect_right(success_risks, risk)) / 2
        for risk in failure_risks
    )
    assert mean_rank / len(success_risks) >= 0.7


def test_every_holdout_attempt_gets_valid_risk_score(spark, any_dir):
    attempts = deduplicate_rows(load_rows(any_dir, "tag_attempts"), "attempt_id")
    risks = collect_as_dict(predict_lock_failures(spark, any_dir), "attempt_id", "risk")
    holdout_ids = {
        row["attempt_id"] for row in attempts if row["started_at"] >= RISKS_FROM
    }
    assert risks.keys() == holdout_ids
    assert all(0 <= risk <= 1 for risk in risks.values())


def test_holdout_labels_do_not_leak_into_risk_scores(spark, small_dir, data_of):
    relabeled_attempts = [
        row | {"error_code": 1205} if row["started_at"] >= RISKS_FROM else row
        for row in load_rows(small_dir, "tag_attempts")
    ]
    data_dirs = (small_dir, data_of(tag_attempts=relabeled_attempts))
    assert_same_rows(
        *(rows_of(predict_lock_failures(spark, d).drop("failed")) for d in data_dirs)
    )


def expected_owner_profiles(data_dir: str) -> list[dict]:
    pets_by_owner = defaultdict(list)
    for row in load_rows(data_dir, "pets"):
        pets_by_owner[normalize_text(row["owner"])].append(row)
    return [
        {
            "owner": min(row["owner"] for row in pets),
            "pets": len(pets),
            "species_count": len({normalize_text(row["species"]) for row in pets}),
            "chipped_share": sum(row["chip_id"] is not None for row in pets)
            / len(pets),
        }
        for pets in pets_by_owner.values()
        if len(pets) > 1
    ]


def test_segments_meet_explained_variance_threshold(spark, any_dir):
    rows = rows_of(segment_repeat_owners(spark, any_dir))
    labels = np.array([row.pop("segment") for row in rows])
    assert_same_rows(rows, expected_owner_profiles(any_dir))
    if rows:
        features = np.array(
            [
                [math.log(row["pets"]), row["species_count"], row["chipped_share"]]
                for row in rows
            ]
        )
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == {0, 1, 2, 3}
        inertia = sum(
            scaled[labels == n].var(axis=0).sum() * sum(labels == n) for n in range(4)
        )
        assert inertia <= 0.6 * (scaled**2).sum()
        points = list(map(tuple, features))
        assert len(set(zip(points, labels))) == len(set(points))


def test_owners_with_identical_features_share_segment(spark, data_of):
    data_dir = data_of(pets=[pet(id_, owner=f"Owner {id_ // 2}") for id_ in range(10)])
    assert {
        row["segment"] for row in rows_of(segment_repeat_owners(spark, data_dir))
    } == {0}


def test_extreme_outlier_gets_separate_segment(spark, data_of):
    pet_counts = {
        "Shelter": 12_000,
        **{f"Owner {n}": 2 + (n < 100) for n in range(50_100)},
    }
    pets = [
        pet(id_, owner=owner)
        for id_, owner in enumerate(Counter(pet_counts).elements())
    ]
    rows = rows_of(segment_repeat_owners(spark, data_of(pets=pets)))
    assert {(row["pets"], row["segment"]) for row in rows} == {
        (2, 0),
        (3, 1),
        (12_000, 2),
    }


def test_forecast_tracks_exponential_growth(spark, data_of):
    monthly_counts = {
        date(2021 + n // 12, n % 12 + 1, 1): round(20 * 1.1**n) for n in range(43)
    }
    dates = Counter(monthly_counts).elements()
    chips = [chip(id_, implanted_on=day, site="North") for id_, day in enumerate(dates)]
    pets = [pet(row["id"]) for row in chips]
    sites = [{"id": 1, "name": "North"}]
    forecast_df = forecast_monthly_implants(
        spark, data_of(chips=chips, pets=pets, sites=sites)
    )
    holdout = rows_of(forecast_df.where("actual IS NOT NULL"))
    assert len(holdout) == 6
    assert all(
        row["forecast"] == pytest.approx(row["actual"], rel=0.02) for row in holdout
    )
