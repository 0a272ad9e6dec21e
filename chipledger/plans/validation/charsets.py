"""Detect stored values that would lose data if exported to a narrower character set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.charsets import count_unencodable_chars, round_trip_charset
from chipledger.operators.grouping import union_with_labels
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import read_tables

NARROWER_CHARSETS = ("utf8mb3", "iso-8859-1", "ascii")


def find_conversion_losses(df: DataFrame, charsets: Sequence[str]) -> DataFrame:
    """Return one row per `charset`, `id` and string `column_name` with a lossy conversion.

    Each row has `stored_value`, `converted_value` and the number of code points `lost`. Values
    are not normalized, so a combining accent is lost independently of its base character.
    Runs in a single scan with no shuffle.
    """

    def build_conversion_struct(charset: str) -> Column:
        return F.struct(
            F.lit(charset).alias("charset"),
            round_trip_charset("stored_value", charset).alias("converted_value"),
            count_unencodable_chars("stored_value", charset).alias("lost"),
        )

    unique_charsets = dict.fromkeys(
        [charsets] if isinstance(charsets, str) else charsets
    )
    if not unique_charsets:
        raise ValueError("name at least one character set")
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return (
        df.unpivot("id", string_cols, "column_name", "stored_value")
        .where(F.isnotnull("stored_value"))
        .select("*", F.inline(F.array(*map(build_conversion_struct, unique_charsets))))
        .where("lost > 0")
    )


def charset_conversion_losses(
    spark: SparkSession, data_dir: str, charsets: Sequence[str] = NARROWER_CHARSETS
) -> DataFrame:
    """List chip and pet values that a charset cannot encode, along with their converted values.

    Supports utf8mb3, utf8mb4 and any single-byte charset, such as ascii or cp1252.
    """
    tables = zip((CHIPS, PETS), read_tables(spark, data_dir, CHIPS, PETS))
    losses_by_table = {
        table.name: find_conversion_losses(df, charsets) for table, df in tables
    }
    losses = union_with_labels(losses_by_table, "table_name")
    return losses.select("charset", *losses.drop("charset").columns)
