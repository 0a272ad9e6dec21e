"""Failure risk model for tagging attempts, using features available when an attempt starts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import timestamp_literal
from chipledger.functions.numbers import stable_sum
from chipledger.operators.effects import AdditiveModel
from chipledger.schema import TAG_ATTEMPTS
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.tables import read_table

# High-contention chips are retried most, so the attempt number is fitted after the chip effect.
_FACTORS = (["hour"], ["chip_id"], ["attempt"])
# Pseudocount added to both observed and expected counts, so rare levels barely affect the odds.
_PRIOR_OUTCOMES = 3.0


def _build_examples(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        *("attempt_id", "chip_id", "attempt"),
        F.hour("started_at").alias("hour"),
        F.col("error_code").isNotNull().alias("failed"),
    ).distinct()


def _failure_probability() -> Column:
    return 1 / (1 + F.exp(-F.col("score")))


def fit_risk_model(attempts: DataFrame) -> AdditiveModel:
    """Fit an additive model of failure log-odds on hour of day, chip and attempt number."""
    counts = checkpoint_rows(
        _build_examples(attempts)
        .groupBy("hour", "chip_id", "attempt")
        .agg(F.count("*").alias("tries"), F.count_if("failed").alias("failures"))
    )
    attempt_count = F.sum("tries")
    observed_failures = F.sum("failures")

    def log_odds(failure_count: Column) -> Column:
        return F.log(
            (failure_count + _PRIOR_OUTCOMES)
            / (attempt_count - failure_count + _PRIOR_OUTCOMES)
        )

    expected_failures = stable_sum(F.col("tries") * _failure_probability())
    model = AdditiveModel(counts.agg(log_odds(observed_failures)).first()[0] or 0.0)
    for factor in _FACTORS:
        model = model.with_factor(
            counts, factor, log_odds(observed_failures) - log_odds(expected_failures)
        )
    return model


def score_attempts(model: AdditiveModel, attempts: DataFrame) -> DataFrame:
    """Return each attempt's failure probability (`risk`) and actual outcome (`failed`)."""
    return model.score(_build_examples(attempts)).select(
        "attempt_id", "failed", _failure_probability().alias("risk")
    )


def predict_lock_failures(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 8, 28)
) -> DataFrame:
    """Predict attempt failures, so that bulk tagging can avoid high-contention chips and hours.

    Attempts that start at or after `learn_before` are scored. Training uses only attempts that
    ended before the cutoff, to avoid leaking outcomes that were not yet known.
    """
    attempts = read_table(spark, data_dir, TAG_ATTEMPTS)
    cutoff = timestamp_literal(learn_before)
    model = fit_risk_model(
        attempts.where(F.greatest("started_at", "ended_at") < cutoff)
    )
    return score_attempts(model, attempts.where(F.col("started_at") >= cutoff))
