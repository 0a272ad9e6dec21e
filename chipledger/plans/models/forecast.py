"""Year-ahead forecast of monthly implants per site, using a trend and multiplicative seasonality.

Implants are first aggregated by site and month. All later steps are window functions over one
site's months, so partition size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.dates import month_starts, today
from chipledger.functions.text import plain
from chipledger.operators.grouping import sum_by_text
from chipledger.plans.implants import count_implants_per_chip
from chipledger.schema import CHIPS, PETS, SITES
from chipledger.sources.tables import read_tables


def build_monthly_series(
    implants: DataFrame, sites: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return monthly implant counts per `site_id` from `start` to `end`, filling gaps with zero."""
    implants_with_month = implants.withColumn(
        "month_start", F.trunc("implanted_on", "month")
    )
    counts = sum_by_text(implants_with_month, ["site"], "implants", ["month_start"])
    date_spine = sites.select(
        F.col("id").alias("site_id"),
        plain("name").alias("plain_site"),
        F.explode(month_starts(start, end)).alias("month_start"),
    )
    return date_spine.join(counts, ["plain_site", "month_start"], "left").select(
        "site_id", "month_start", F.coalesce("implants", F.lit(0)).alias("implants")
    )


def forecast_series(series: DataFrame, learn_before: date) -> DataFrame:
    """Add a `forecast` to `build_monthly_series` output, fitted on months before `learn_before`.

    The growth rate is the slope of log rolling 12-month totals, which cancel out seasonality.
    Each calendar month's level is then estimated from the detrended series. Months before a site's
    first implant are excluded, so a site that opened late is not treated as low-volume.
    """

    def site_window(*keys: Column | str) -> WindowSpec:
        return Window.partitionBy("site_id", *keys).orderBy("month_start")

    def unbounded_site_window(*keys: Column | str) -> WindowSpec:
        return site_window(*keys).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    is_open = F.sum("implants").over(site_window()) > 0
    training_count = F.when(
        (F.col("month_start") < learn_before) & is_open, F.col("implants")
    )
    month_offset = F.months_between("month_start", F.lit(learn_before))

    rolling_window = site_window().rowsBetween(-11, 0)
    rolling_total = F.when(
        F.count("known").over(rolling_window) == 12, F.sum("known").over(rolling_window)
    )
    slope = F.regr_slope(F.log(F.col("yearly") + 1), month_offset).over(
        unbounded_site_window()
    )

    def estimate_level(window: WindowSpec) -> Column:
        exposure = F.sum(F.when(F.col("known").isNotNull(), F.col("trend"))).over(
            window
        )
        return F.try_divide(F.sum("known").over(window), exposure)

    seasonal_level = estimate_level(unbounded_site_window(F.month("month_start")))
    forecast = F.col("trend") * F.coalesce(
        seasonal_level, estimate_level(unbounded_site_window()), F.lit(0.0)
    )
    return (
        series.withColumn("known", training_count)
        .withColumn("yearly", rolling_total)
        .withColumn("trend", F.exp(F.zeroifnull(slope) * month_offset))
        .select(*series.columns, forecast.alias("forecast"))
    )


def forecast_monthly_implants(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    learn_from: date = date(2014, 9, 1),
    learn_before: date = date(2024, 2, 1),
    months: int = 12,
) -> DataFrame:
    """Forecast each site's monthly implants `months` months ahead, with actuals for holdout months.

    `actual` is populated only for months before the month of `as_of`. That month has no actual
    because all open reservations are dated in it.
    """
    learn_before = learn_before.replace(day=1)
    pets, chips, sites = read_tables(spark, data_dir, PETS, CHIPS, SITES)
    last_month = F.add_months(F.lit(learn_before), months - 1)
    series = build_monthly_series(
        count_implants_per_chip(pets, chips), sites, F.lit(learn_from), last_month
    )
    actual = F.when(
        F.col("month_start") < F.trunc(today(as_of), "month"), F.col("implants")
    )
    return (
        forecast_series(series, learn_before)
        .where(F.col("month_start") >= learn_before)
        .select("site_id", "month_start", actual.alias("actual"), "forecast")
    )
