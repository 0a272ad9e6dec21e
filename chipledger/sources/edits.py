"""Copy-on-write edits to large tables: only files containing changed rows are rewritten."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.id_sets import IdSet
from chipledger.sources import files
from chipledger.sources.arrangement import group_by_table_folder
from chipledger.sources.regrouping import repartition_for_rewrite
from chipledger.sources.scratch import stage_and_measure
from chipledger.sources.snapshots import Rewrite, Snapshot
from chipledger.sources.tables import POSITION_COLUMN, Table

# With fewer changes per affected file, writing the changed rows separately would create tiny files.
_MANY_CHANGES_PER_FILE = 256


class TableEdit(NamedTuple):
    """The `rewrite` to commit for a table and the `changed` rows, staged to avoid recomputation."""

    rewrite: Rewrite
    changed: DataFrame


def build_table_edit(
    snapshot: Snapshot,
    table: Table,
    changes_df: DataFrame,
    inserts_df: DataFrame | None = None,
) -> TableEdit:
    """Build an edit that replaces stored rows with `changes_df` and adds any rows in `inserts_df`.

    `changes_df` holds rows from `snapshot.read_keyed(table)`, each at most once, with updated
    values and optional extra columns. A row whose `id` was set to null is deleted. No rows are
    collected to the driver, only the affected file paths and change count observed during staging.

    Large change sets are written to separate files to avoid shuffling the unchanged rows. Small
    ones are merged with the unchanged rows to avoid accumulating small files.
    """
    spark = snapshot.spark
    paths = snapshot.folders_of(table)
    unkeyed_df = changes_df.drop(*table.arrangement.key_types)
    change_metrics = F.struct(F.collect_set(f"{POSITION_COLUMN}.file"), F.count("*"))
    changes_df, (affected_paths, change_count) = stage_and_measure(
        unkeyed_df, change_metrics
    )
    if "" in affected_paths:
        affected_paths = [
            *filter(None, affected_paths),
            *group_by_table_folder(paths)[""],
        ]
    if not affected_paths:
        return TableEdit(Rewrite(paths, inserts_df), changes_df)

    stored_table = table.marked
    retained_paths = files.exclude_paths(spark, paths, affected_paths)
    upserts_df = stored_table.empty(spark)
    for df in (changes_df.where(F.isnotnull("id")), inserts_df):
        if df is not None:
            upserts_df = upserts_df.unionByName(df, allowMissingColumns=True).select(
                stored_table.columns
            )
    changed_ids = IdSet.of(changes_df.select(f"{POSITION_COLUMN}.id"))
    unchanged_df = changed_ids.outside(
        stored_table.read_in_stretches(spark, affected_paths), "id"
    )
    if changed_ids.is_bitmap and change_count >= _MANY_CHANGES_PER_FILE * len(
        affected_paths
    ):
        df = repartition_for_rewrite(unchanged_df, table.arrangement.folder, upserts_df)
        return TableEdit(Rewrite(retained_paths, df, is_ordered=True), changes_df)
    return TableEdit(
        Rewrite(
            retained_paths, unchanged_df.select(stored_table.columns).union(upserts_df)
        ),
        changes_df,
    )


def removed(df: DataFrame) -> DataFrame:
    """Mark rows from `read_keyed` for deletion by `build_table_edit` by setting `id` to null."""
    return df.select(POSITION_COLUMN, F.lit(None).cast("bigint").alias("id"))
