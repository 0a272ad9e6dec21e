"""Age-at-implant model, used to impute missing birth dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import MAX_IMPLANT_AGE, MIN_IMPLANT_AGE
from chipledger.functions.numbers import clamp
from chipledger.functions.text import plain
from chipledger.operators.effects import AdditiveModel
from chipledger.plans.implants import all_implants, gap_days
from chipledger.sources.scratch import checkpoint_rows

_FEATURE_COLUMNS = ("species", "breed", "site")
_FACTORS = (["species"], ["site"], ["species", "breed"])
# Shrinkage prior: a factor level with this many observations gets half its measured effect.
_PRIOR_IMPLANTS = 3


def _normalize_features(df: DataFrame) -> DataFrame:
    return df.withColumns({name: plain(name) for name in _FEATURE_COLUMNS})


def fit_age_model(implants: DataFrame) -> AdditiveModel:
    """Fit an additive model of age at implant, using only implants in the expected age range.

    Each effect is based on the median residual because the age distribution is right-skewed.
    """
    inliers = implants.where(gap_days().between(MIN_IMPLANT_AGE, MAX_IMPLANT_AGE))
    counts = checkpoint_rows(
        _normalize_features(
            inliers.groupBy(*_FEATURE_COLUMNS, gap_days().alias("age")).count()
        )
    )
    global_median = counts.agg(F.percentile("age", 0.5, F.col("count"))).first()[0]

    sample_size = F.sum("count")
    median_residual = F.percentile(F.col("age") - F.col("score"), 0.5, F.col("count"))
    # Round to whole days to limit the number of distinct residuals and each median's memory use.
    effect = F.rint(median_residual * sample_size / (sample_size + _PRIOR_IMPLANTS))
    model = AdditiveModel(global_median or (MIN_IMPLANT_AGE + MAX_IMPLANT_AGE) / 2)
    for factor in _FACTORS:
        model = model.with_factor(counts, factor, effect)
    return model


def estimate_births(model: AdditiveModel, implants: DataFrame) -> DataFrame:
    """Predict each pet's age at implant in days (`predicted_gap`) and derive its birth date."""
    predicted_age = clamp(F.rint("score").cast("int"), MIN_IMPLANT_AGE, MAX_IMPLANT_AGE)
    return model.score(_normalize_features(implants)).select(
        "pet_id",
        gap_days().alias("gap_days"),
        predicted_age.alias("predicted_gap"),
        F.date_sub("implanted_on", predicted_age).alias("estimated_born_on"),
    )


def estimate_age_at_implant(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Model age at implant from species, breed and site, and estimate birth dates.

    Predictions cover pets with no birth date and all implants on or after `learn_before`, which
    serve as a holdout set for comparison with the actual `gap_days`.
    """
    implants = all_implants(spark, data_dir).where(F.col("implanted_on").isNotNull())
    is_before_cutoff = F.col("implanted_on") < learn_before
    model = fit_age_model(implants.where(is_before_cutoff))
    return estimate_births(
        model, implants.where(~is_before_cutoff | F.col("born_on").isNull())
    )
