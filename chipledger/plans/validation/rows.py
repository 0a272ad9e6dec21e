"""Defaults and row-level validation for incoming rows. Valid data produces an empty report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.operators.rules import first_violated_rule, find_violations
from chipledger.schema import CHIP_INTAKE, CHIPS, PET_INTAKE, PETS, RUN_TIMES
from chipledger.sources.tables import Table, read_table


def was_omitted(column: str) -> Column:
    """Return whether the insert omitted `column`, as opposed to setting it to an explicit null."""
    return F.expr(f"array_contains(omitted, '{column}') IS TRUE")


def with_defaults(intake: DataFrame, table: Table) -> DataFrame:
    """Fill omitted columns with their defaults from `table`, or null if there is no default."""
    return intake.withColumns(
        {
            column: F.when(was_omitted(column), table.default(column)).otherwise(
                intake[column]
            )
            for column in table.value_columns
        }
    )


def find_intake_violations(intake: DataFrame, table: Table, as_of: date) -> DataFrame:
    """Return all violations of `table` rules in the incoming rows. Only violations are shuffled."""
    return find_violations(
        with_defaults(intake, table), table.rules, ["row_id"], as_of
    ).distinct()


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to omitted columns of incoming chips, preserving explicit nulls."""
    defaulted_count = sum(was_omitted(name).cast("int") for name in CHIPS.value_columns)
    return (
        with_defaults(read_table(spark, data_dir, CHIP_INTAKE), CHIPS)
        .select("row_id", *CHIPS.value_columns, defaulted_count.alias("defaulted"))
        .distinct()
    )


def check_chip_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report every required-value, length, flag and future-date violation in incoming chips."""
    return find_intake_violations(
        read_table(spark, data_dir, CHIP_INTAKE), CHIPS, as_of
    )


def check_pet_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report every required-value, length, range and future-date violation in incoming pets."""
    return find_intake_violations(read_table(spark, data_dir, PET_INTAKE), PETS, as_of)


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timing measurements whose variant is missing or outside the allowed set."""
    return (
        read_table(spark, data_dir, RUN_TIMES)
        .withColumn("rule", first_violated_rule(RUN_TIMES.rules))
        .where(F.col("rule").isNotNull())
        .distinct()
        .groupBy("measurement_id", F.col("variant").alias("bad_value"), "rule")
        .agg(F.count("*").alias("row_count"))
    )
