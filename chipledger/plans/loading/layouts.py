"""Clustered and bucketed copies of the pets and chips tables, used in place of database indexes.

Each copy is committed with a fingerprint of its source data, which `refresh_layouts` compares
with the registry's current tables to detect stale copies.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import plain, plain_value
from chipledger.operators.grouping import union_with_labels
from chipledger.plans.implants import join_implants
from chipledger.schema import CHIPS, INT, PETS, STRING
from chipledger.sources.catalog import publish_buckets
from chipledger.sources.regrouping import repartition_for_rewrite
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    fingerprint,
    resolve_table_paths,
    read_verified,
    get_verified_paths,
)

_ROWS_PER_BUCKET = 4_000_000
# A clustered file may contain every text value, so lookups rely on row group and page skipping.
_ROWS_PER_ROW_GROUP = 1 << 15

_BUCKETED_PETS = Table("pets_bucketed", PETS.schema)
_BUCKETED_CHIPS = Table("chips_bucketed", CHIPS.schema)
# Pets that would skew a bucket: those whose chip_id is null or a hot key.
UNBUCKETED_PETS = Table("pets_unbucketed", PETS.schema)
_BUCKETING_KEY = "bucketing"


@dataclass(frozen=True)
class ClusteredLayout:
    """A layout for text and date filters, partitioned by year and sorted by text and date.

    The normalized text is materialized because file statistics only support filters on stored
    columns. The text is never a partition column, as that would turn empty strings into nulls.
    """

    source: Table
    text: str
    day: str

    @property
    def table(self) -> Table:
        """The table definition of the clustered copy."""
        schema = self.source.extended(plain_text=STRING, year=INT).schema
        name = f"{self.source.name}_clustered"
        return Table(
            name, schema, partition_by=("year",), rows_per_group=_ROWS_PER_ROW_GROUP
        )

    def arrange(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return source rows in write order, without shuffling rows already co-located by year."""
        source_df = self.source.read_in_stretches(
            spark, get_verified_paths(spark, data_dir, self.source)
        )
        cluster_keys = {"year": F.year(self.day), "plain_text": plain(self.text)}
        keyed_df = repartition_for_rewrite(source_df, cluster_keys["year"]).withColumns(
            cluster_keys
        )
        return keyed_df.sortWithinPartitions(*cluster_keys, self.day, "id")

    def search(
        self,
        snapshot: Snapshot,
        text: str | None = None,
        since: date | Column | None = None,
        until: date | Column | None = None,
    ) -> DataFrame:
        """Read matching rows from the copy, using partition pruning and row group skipping."""
        df = snapshot.read(self.table)
        if text is not None:
            df = df.where(F.col("plain_text") == plain_value(text))
        if since is not None:
            df = df.where(
                (F.col("year") >= F.year(F.lit(since))) & (F.col(self.day) >= since)
            )
        if until is not None:
            df = df.where(
                (F.col("year") <= F.year(F.lit(until))) & (F.col(self.day) <= until)
            )
        return df.select(self.source.columns)

    def inventory(self, snapshot: Snapshot) -> DataFrame:
        """Return the copy's row count, id range and date range per raw text value and year."""
        return (
            snapshot.read(self.table)
            .groupBy(F.col(self.text).alias("group_name"), "year")
            .agg(
                F.count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.min(self.day).alias("first_on"),
                F.max(self.day).alias("last_on"),
            )
        )


CHIPS_BY_SITE = ClusteredLayout(CHIPS, "site", "implanted_on")
PETS_BY_SPECIES = ClusteredLayout(PETS, "species", "born_on")
CLUSTERED_LAYOUTS = (CHIPS_BY_SITE, PETS_BY_SPECIES)


def choose_bucket_count(*dfs: DataFrame) -> int:
    """Choose a bucket count that keeps buckets small and uses all cores, up to Spark's limit."""
    spark = dfs[0].sparkSession
    required_buckets = math.ceil(max(df.count() for df in dfs) / _ROWS_PER_BUCKET)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets
    )


def _get_source_fingerprint(
    snapshot: Snapshot, data_dir: str, *tables: Table
) -> list[str]:
    return fingerprint(*resolve_table_paths(snapshot.spark, data_dir, *tables))


def _commit_clustered(
    snapshot: Snapshot, data_dir: str, layouts: Sequence[ClusteredLayout]
) -> Snapshot:
    fingerprints = {
        layout.table.name: _get_source_fingerprint(snapshot, data_dir, layout.source)
        for layout in layouts
    }
    copies = {
        layout.table: layout.arrange(snapshot.spark, data_dir) for layout in layouts
    }
    return snapshot.commit(copies, progress=fingerprints)


def _commit_bucketed(
    snapshot: Snapshot,
    data_dir: str,
    namespace: str | None = None,
    buckets: int | None = None,
) -> Snapshot:
    source_fingerprint = _get_source_fingerprint(snapshot, data_dir, PETS, CHIPS)
    pets, chips = (
        read_verified(snapshot.spark, data_dir, table) for table in (PETS, CHIPS)
    )
    buckets = buckets or choose_bucket_count(pets, chips)
    # A hot key has enough pets to fill a bucket alone, so there are fewer hot keys than buckets.
    pets_per_chip = pets.where("chip_id IS NOT NULL").groupBy("chip_id").count()
    hot_key_counts = pets_per_chip.where(
        F.col("count") > max(pets.count() / buckets, 1)
    )
    hot_chip_ids = sorted(chip_id for chip_id, _ in hot_key_counts.collect())
    is_unbucketed = F.col("chip_id").isNull() | F.col("chip_id").isin(hot_chip_ids)
    copies = {
        replace(_BUCKETED_PETS, buckets=("chip_id", buckets)): pets.where(
            ~is_unbucketed
        ),
        replace(_BUCKETED_CHIPS, buckets=("id", buckets)): chips,
        UNBUCKETED_PETS: pets.where(is_unbucketed),
    }
    metadata = {
        _BUCKETING_KEY: {
            "origin": source_fingerprint,
            "buckets": buckets,
            "crowded": hot_chip_ids,
        }
    }
    return snapshot.publish(namespace=namespace).commit(copies, progress=metadata)


def join_bucketed_implants(snapshot: Snapshot) -> DataFrame:
    """Join the bucketed pets and chips into implants without a shuffle.

    The copies are registered as `pets_by_chip`, `pets_unbucketed` and `chips_by_id` in the
    registry's namespace. The few hot-key chips, if any, are broadcast-joined to their pets.
    """
    namespace = snapshot.publish(UNBUCKETED_PETS).manifest.namespace
    buckets, hot_chip_ids = (
        snapshot.progress[_BUCKETING_KEY][field] for field in ("buckets", "crowded")
    )

    def register_table(table: Table, name: str, bucket_column: str) -> DataFrame:
        [path] = snapshot.folders_of(table)
        return publish_buckets(
            snapshot.spark, name, table.schema, path, bucket_column, buckets
        )

    chips = register_table(_BUCKETED_CHIPS, f"{namespace}.chips_by_id", "id")
    pets = register_table(_BUCKETED_PETS, f"{namespace}.pets_by_chip", "chip_id")
    implants = join_implants(pets, chips)
    if not hot_chip_ids:
        return implants
    hot_chips = F.broadcast(chips.where(chips.id.isin(hot_chip_ids)))
    return implants.union(join_implants(snapshot.read(UNBUCKETED_PETS), hot_chips))


def refresh_layouts(snapshot: Snapshot) -> Snapshot:
    """Rebuild any copy that is missing or stale relative to the registry's pets and chips."""

    def get_fingerprint(*tables: Table) -> list[str]:
        return fingerprint(*map(snapshot.folders_of, tables))

    snapshot = snapshot.holding(PETS, CHIPS)
    stale = [
        layout
        for layout in CLUSTERED_LAYOUTS
        if snapshot.progress.get(layout.table.name) != get_fingerprint(layout.source)
    ]
    snapshot = _commit_clustered(snapshot, snapshot.root, stale)
    if snapshot.progress.get(_BUCKETING_KEY, {}).get("origin") != get_fingerprint(
        PETS, CHIPS
    ):
        snapshot = _commit_bucketed(snapshot, snapshot.root)
    return snapshot


def write_clustered(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write chips and pets clustered for date, site and species filters, and return a summary."""
    snapshot = _commit_clustered(
        Snapshot.open(spark, target), data_dir, CLUSTERED_LAYOUTS
    )
    return union_with_labels(
        {
            layout.source.name: layout.inventory(snapshot)
            for layout in CLUSTERED_LAYOUTS
        },
        "table_name",
    )


def write_bucketed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write pets and chips bucketed by chip id, and return their shuffle-free join."""
    snapshot = _commit_bucketed(
        Snapshot.open(spark, target), data_dir, namespace, buckets
    )
    return join_bucketed_implants(snapshot)
