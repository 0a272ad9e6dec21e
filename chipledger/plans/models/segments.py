"""Segmentation of multi-pet owners, as a basis for tailored plans and discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import plain
from chipledger.operators.clustering import with_clusters
from chipledger.schema import PETS
from chipledger.sources.scratch import checkpoint_rows
from chipledger.sources.tables import read_table


def build_owner_profiles(pets: DataFrame) -> DataFrame:
    """Compute pet count, distinct species count and chipped share for each multi-pet owner."""
    return (
        pets.groupBy(plain("owner").alias("plain_owner"))
        .agg(
            F.min("owner").alias("owner"),
            F.count("*").alias("pets"),
            F.count_distinct(plain("species")).alias("species_count"),
            (F.count("chip_id") / F.count("*")).alias("chipped_share"),
        )
        .where(F.col("pets") > 1)
        .drop("plain_owner")
    )


def segment_repeat_owners(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster multi-pet owners into segments, numbered from small to large."""
    profiles = checkpoint_rows(build_owner_profiles(read_table(spark, data_dir, PETS)))
    features = [F.log("pets"), F.col("species_count"), F.col("chipped_share")]
    return with_clusters(profiles, features, segments, "segment")
