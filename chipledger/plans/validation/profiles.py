"""Column profiling: row counts, null counts and exact or approximate distinct counts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.sketches import (
    MAX_SKETCH_TASKS,
    distinct_estimate,
    distinct_sketch,
    fingerprint,
)
from chipledger.functions.text import plain
from chipledger.operators.grouping import union_with_labels, union_all
from chipledger.schema import CHIPS, PETS, REGISTRY_CHANGES
from chipledger.sources.tables import Table, read_tables


def aggregate_column_metrics(
    rows: DataFrame, metrics: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Compute `row_count` and `metrics` for each `column_name` in a single aggregation."""
    metric_structs = [
        F.struct(F.lit(column), *(metric_fn(column) for metric_fn in metrics.values()))
        for column in rows.columns
    ]
    return (
        rows.agg(
            F.count("*").alias("row_count"), F.array(*metric_structs).alias("entries")
        )
        .select("row_count", F.inline("entries"))
        .toDF("row_count", "column_name", *metrics)
    )


def _count_distinct_values(
    rows: DataFrame, columns: list[str], is_text: bool
) -> DataFrame:
    """Count `rows` and raw variants (`spellings`) per distinct value in columns of one type."""
    # Identify columns by ordinal, which is cheaper to shuffle than the column name.
    struct_exprs = ", ".join(
        f"({rows.columns.index(c)} AS ordinal, `{c}` AS value)" for c in columns
    )
    value_counts = (
        rows.selectExpr(f"inline(array({struct_exprs}))")
        .groupBy("ordinal", "value")
        .agg(F.count("*").alias("rows"), F.lit(1).alias("spellings"))
    )
    if is_text:
        value_counts = value_counts.groupBy(
            "ordinal", plain("value").alias("value")
        ).agg(F.sum("rows").alias("rows"), F.count("*").alias("spellings"))
    return value_counts.selectExpr(
        "ordinal", "value IS NULL AS is_null", "rows", "spellings"
    )


def exact_profile(rows: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column.

    `distinct_count` counts distinct normalized values; `spellings` counts distinct raw values.
    """
    columns_by_type: dict[str, list[str]] = {}
    for column, data_type in rows.dtypes:
        columns_by_type.setdefault(data_type, []).append(column)
    value_counts = union_all(
        _count_distinct_values(rows, columns, data_type == "string")
        for data_type, columns in columns_by_type.items()
    )
    # Zero-count null entries leave totals unchanged and ensure one row per column on empty input.
    zero_counts = rows.sparkSession.range(len(rows.columns)).selectExpr(
        "int(id)", "true", "0", "0"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("ordinal")
        .agg(
            F.get(F.lit(rows.columns), "ordinal").alias("column_name"),
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(is_null, rows, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("sum(if(is_null, 0, spellings)) AS spellings"),
        )
        .drop("ordinal")
    )


def estimated_profile(rows: DataFrame) -> DataFrame:
    """Compute exact row and null counts and estimate the distinct raw values in each column."""
    hashed = rows.withColumns({column: fingerprint(column) for column in rows.columns})
    metrics = {
        "filled": F.count,
        "distinct_estimate": lambda column: distinct_estimate(distinct_sketch(column)),
    }
    return aggregate_column_metrics(
        hashed.coalesce(MAX_SKETCH_TASKS), metrics
    ).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "distinct_estimate",
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    *tables: Table,
) -> DataFrame:
    table_dfs = zip(tables, read_tables(spark, data_dir, *tables))
    return union_with_labels(
        {table.name: profile_fn(df) for table, df in table_dfs}, "table_name"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of chips and pets."""
    return _profile_tables(spark, data_dir, exact_profile, CHIPS, PETS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile chips, pets and the change feed in one scan each, shuffling only sketches."""
    return _profile_tables(
        spark, data_dir, estimated_profile, CHIPS, PETS, REGISTRY_CHANGES
    )
