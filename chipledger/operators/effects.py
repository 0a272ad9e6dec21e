"""Additive models over categorical features, fitted and applied with aggregates and joins.

A prediction is a base value plus one effect per factor. Effects are stored as tables, so a factor
may have any number of levels. Unseen levels have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.grouping import skew_join
from chipledger.sources.scratch import checkpoint_rows, stage


@dataclass(frozen=True)
class AdditiveModel:
    """A `base` score plus, for each factor, its columns and a table of `level` and `effect`."""

    base: float
    effects: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    def with_factor(
        self, training: DataFrame, factor: Sequence[str], effect: Column
    ) -> AdditiveModel:
        """Return a model with an additional factor fitted to the current residuals.

        `effect` is an aggregate over the training rows of one level, which have the current
        prediction in `score`. Null is treated as its own level.
        """
        levels = self.score(training).groupBy(F.struct(*factor).alias("level"))
        fitted = stage(levels.agg(effect.alias("effect")))
        return AdditiveModel(self.base, (*self.effects, (factor, fitted)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction as the column `score`. Skewed levels are salted across tasks."""
        columns = df.columns
        df = df.withColumn("score", F.lit(float(self.base)))
        for i, (factor, fitted) in enumerate(self.effects):
            # A skew join reads its input twice; checkpoint so this doesn't compound across factors.
            with_level = (checkpoint_rows(df) if i else df).withColumn(
                "level", F.struct(*factor)
            )
            df = (
                skew_join(with_level, fitted, ["level"], columns, "left")
                .withColumn("score", F.col("score") + F.coalesce("effect", F.lit(0.0)))
                .drop("level", "effect")
            )
        return df
