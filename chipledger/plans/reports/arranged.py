"""The three benchmark reports, computed from table layouts optimized for their queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chipledger.defaults import AS_OF, BREZAL, CATS, MIN_IMPLANT_AGE
from chipledger.functions.dates import days_before, months_before
from chipledger.operators.grouping import union_with_labels
from chipledger.plans.changes import feed
from chipledger.plans.changes.updates import commit_update
from chipledger.plans.implants import count_implants_per_chip
from chipledger.plans.loading import layouts
from chipledger.plans.reports.ages import filter_by_implant_age
from chipledger.plans.reports.counts import count_per_month_and_site
from chipledger.plans.views.details import daily_firsts_view
from chipledger.schema import BIGINT, CHIPS, DATE, INT, PETS, REGISTRY_CHANGES, STRING
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import columns, read_verified

_COMBINED_REPORT_SCHEMA = columns(
    **{"year": INT, "month": INT, "site": STRING, "implants": BIGINT},
    **{
        "pet_id": BIGINT,
        "chip_id": BIGINT,
        "pet_name": STRING,
        "species": STRING,
        "breed": STRING,
    },
    **{
        "born_on": DATE,
        "owner": STRING,
        "code": STRING,
        "implanted_on": DATE,
        "notes": STRING,
    },
    **{"gap_days": INT, "days_since_implant": INT, "day_rank": INT},
)


def _report_monthly_cat_implants(state: Snapshot, as_of: date) -> DataFrame:
    cats = layouts.PETS_BY_SPECIES.search(state, CATS)
    recent_chips = layouts.CHIPS_BY_SITE.search(state, since=months_before(as_of, 6))
    return count_per_month_and_site(count_implants_per_chip(cats, recent_chips))


def _report_implants_near_100_days(state: Snapshot, as_of: date) -> DataFrame:
    implants = layouts.join_bucketed_implants(state)
    return filter_by_implant_age(implants, 95, 105, BREZAL, also=["pet_id", "chip_id"])


def _report_first_daily_implants(
    state: Snapshot, as_of: date, days: int = 10
) -> DataFrame:
    pets = layouts.PETS_BY_SPECIES.search(
        state, until=days_before(as_of, MIN_IMPLANT_AGE)
    )
    chips = layouts.CHIPS_BY_SITE.search(
        state, since=days_before(as_of, days), until=as_of
    )
    first_implants = daily_firsts_view(as_of, days, with_pet_id=True).over(pets, chips)
    return first_implants.withColumnRenamed("id", "chip_id")


REPORTS = {
    "Q1": _report_monthly_cat_implants,
    "Q2": _report_implants_near_100_days,
    "Q3": _report_first_daily_implants,
}


def _run_all_reports(state: Snapshot, as_of: date) -> DataFrame:
    results = {
        code: report_fn(state, as_of).to(_COMBINED_REPORT_SCHEMA)
        for code, report_fn in REPORTS.items()
    }
    return stage(union_with_labels(results, "report"))


def report_from_layouts(
    spark: SparkSession, registry: str, report: str = "Q1", as_of: date = AS_OF
) -> DataFrame:
    """Run one benchmark report on a registry's optimized layouts, refreshing any that are stale.

    Q1 is `monthly_count_by_site`, Q2 `implanted_in_age_range` and Q3 `recent_top_per_day`.
    """
    if report not in REPORTS:
        raise ValueError(f"the report must be one of {', '.join(REPORTS)}")
    return REPORTS[report](
        layouts.refresh_layouts(Snapshot.open(spark, registry)), as_of
    )


def reports_from_layouts(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run all three benchmark reports on optimized layouts, before and after pending updates.

    Each row is labeled with `state` and `report`. Columns not used by that report are null.
    """
    changes = read_verified(spark, data_dir, REGISTRY_CHANGES)
    state = layouts.refresh_layouts(
        Snapshot.open(spark, target).start_from(data_dir, PETS, CHIPS)
    )
    before = _run_all_reports(state, as_of)
    state, _ = commit_update(
        state, CHIPS, feed.build_chip_update(*feed.CHIP_ASSIGNMENTS), changes
    )
    state, _ = commit_update(state, PETS, feed.build_pet_update(as_of), changes)
    after = _run_all_reports(layouts.refresh_layouts(state), as_of)
    return union_with_labels({"before": before, "after": after}, "state")
