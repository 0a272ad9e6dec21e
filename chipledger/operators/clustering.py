"""Deterministic k-means using Spark aggregates; only the centroids are collected to the driver.

Rows with identical features collapse into one weighted point. Multiple restarts share the same
passes over those points, and order-independent sums keep the result reproducible.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.literals import array_literal
from chipledger.functions.numbers import stable_sum
from chipledger.sources.scratch import checkpoint_rows

# Centroids keyed by restart index.
_CentroidsByRestart = dict[int, list[list[float]]]


def _mean(value: Column) -> Column:
    return F.try_divide(stable_sum(value), F.count("*"))


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(F.struct(_mean(x), _mean(x * x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (
            (x - mean) / max(mean_square - mean**2, 1e-12) ** 0.5
            if has_variance
            else F.lit(0.0)
        )
        for x, (mean, mean_square, has_variance) in zip(features, moments)
    ]


def _with_nearest(points: DataFrame, centroids: _CentroidsByRestart) -> DataFrame:
    """Return each row once per `_restart`, with its `_nearest` centroid and squared `_distance`."""
    records = [
        {"_restart": restart, "_centres": coords}
        for restart, coords in centroids.items()
    ]
    schema = "array<struct<_restart: int, _centres: array<array<double>>>>"
    sq_dist = "aggregate(zip_with(_point, c, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)"
    nearest = (
        f"array_min(transform(_centres, (c, i) -> struct({sq_dist} AS d, i AS i)))"
    )
    return (
        points.select("*", F.inline(array_literal(records, schema)))
        .withColumn("_best", F.expr(nearest))
        .selectExpr("*", "_best.i AS _nearest", "_best.d AS _distance")
    )


def _init_centroids(points: DataFrame, k: int, restarts: int) -> _CentroidsByRestart:
    """Seed with k-means++: sample by weight times squared distance, using hashes for randomness."""
    centroids: _CentroidsByRestart = {restart: [] for restart in range(restarts)}
    sample_weight = F.col("weight") * F.coalesce("_distance", F.lit(1.0))
    random_bits = F.shiftrightunsigned(
        F.xxhash64("_point", "_restart", F.size("_centres")), 11
    )
    sample_key = -F.log((random_bits + 1) / 2**53) / sample_weight
    for _ in range(k):
        candidates = (
            _with_nearest(points, centroids)
            .where(sample_weight > 0)
            .groupBy("_restart")
        )
        for restart, centroid in candidates.agg(
            F.min_by("_point", sample_key)
        ).collect():
            centroids[restart].append(centroid)
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: _CentroidsByRestart, tolerance: float
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence and return the lowest-error restart's centroids."""
    weight = F.col("weight")
    axes = range(len(centroids[0][0]))
    mean = F.array(
        *(stable_sum(weight * F.col("_point")[axis]) / F.sum(weight) for axis in axes)
    )
    error = stable_sum(weight * F.col("_distance"))
    results = {restart: (math.inf, coords) for restart, coords in centroids.items()}
    while centroids:
        clusters = _with_nearest(points, centroids).groupBy("_restart", "_nearest")
        stats = sorted(clusters.agg(mean.alias("mean"), error.alias("error")).collect())
        for restart in list(centroids):
            restart_stats = [row for row in stats if row["_restart"] == restart]
            old_error = results[restart][0]
            new_error = sum(row["error"] for row in restart_stats)
            centroids[restart] = [row["mean"] for row in restart_stats]
            results[restart] = (new_error, centroids[restart])
            if new_error >= old_error * (1 - tolerance):
                del centroids[restart]
    return min(results.values())[1]


def with_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    output_col: str,
    restarts: int = 8,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each row's cluster label, from 0 to `k` - 1 in ascending centroid order.

    A restart converges when an iteration's relative drop in squared error is below `tolerance`.
    """
    scaled = _standardize_features(df, [feature.cast("double") for feature in features])
    vectors = df.withColumn("_point", F.array(*scaled))
    points = checkpoint_rows(
        vectors.groupBy("_point").agg(F.count("*").alias("weight"))
    )
    centroids = _init_centroids(points, k, restarts)
    best = (
        sorted(_refine_centroids(points, centroids, tolerance)) if centroids[0] else []
    )
    return _with_nearest(vectors, {0: best}).select(
        *df.columns, F.col("_nearest").alias(output_col)
    )
