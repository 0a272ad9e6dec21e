"""Fuzzy matching of owner names that differ only by typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import plain
from chipledger.operators.components import connected_components
from chipledger.operators.grouping import skew_join, with_group_aggregates
from chipledger.operators.typos import find_one_edit_edges
from chipledger.schema import PETS
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.tables import read_table


def cluster_owners(pets: DataFrame, min_length: int) -> DataFrame:
    """Return each pet's owner cluster: its lowest pet id, distinct name count and pet count.

    Clusters are connected components of normalized names linked at edit distance 1. Names are
    deduplicated first and keyed by lowest pet id, so a large owner such as a shelter is one vertex.
    """
    pet_owners = stage(
        with_group_aggregates(
            pets.select("id", plain("owner").alias("text")),
            ["text"],
            {"form_id": F.min("id"), "form_pets": F.count("*")},
            spread_by=["id"],
        )
    )
    distinct_names = pet_owners.where("id = form_id")
    components = connected_components(
        find_one_edit_edges(distinct_names.select("id", "text"), min_length)
    )
    aggregations = {
        "cluster_id": F.min("form_id"),
        "forms": F.count("*"),
        "pets": F.sum("form_pets"),
    }
    matched = checkpoint_rows(
        components.toDF("form_id", "component").join(
            distinct_names.drop("text"), "form_id"
        )
    )
    clustered = with_group_aggregates(
        matched, ["component"], aggregations, spread_by=["form_id"]
    )
    clusters = stage(clustered.select("form_id", *aggregations))
    return skew_join(pet_owners, clusters, ["form_id"], ["id"], "left").selectExpr(
        "id",
        "coalesce(cluster_id, form_id) AS cluster_id",
        "coalesce(forms, 1) AS forms",
        "coalesce(pets, form_pets) AS pets",
    )


def owner_spelling_clusters(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Cluster owner names that differ only by typos, so that their pets are counted together.

    Names shorter than `min_length` are not fuzzy-matched, as they often produce false positives.
    """
    return cluster_owners(read_table(spark, data_dir, PETS), min_length)
