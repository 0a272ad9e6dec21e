"""Embed small collections in a query plan as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Convert a list to one literal. `lit` would cost an expression and a JVM call per value."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def strings_to_df(spark: SparkSession, values: Iterable[str], column: str) -> DataFrame:
    """Create a single-column DataFrame from a small collection of strings."""
    return single_row_df(spark).select(
        F.explode(array_literal(list(values), "array<string>")).alias(column)
    )
