"""Bulk key updates and deletes on a parent table, cascaded to its child rows.

Parents are keyed by `id`. Keys that match no parent are ignored, so foreign keys that were already
dangling are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.id_sets import filter_by_ids
from chipledger.operators.screening import prune_by_values
from chipledger.sources.scratch import stage


def remap_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap `column` using an `(old_id, new_id)` mapping, keeping its previous value in `was`."""
    original = F.col(column)
    remapped = F.when(F.col("old_id").isNull(), original).otherwise(F.col("new_id"))
    return (
        df.join(mapping, original == F.col("old_id"), "left")
        .withColumns({column: remapped, "was": original})
        .drop("old_id", "new_id")
    )


def remap_nullable_foreign_key(
    children: DataFrame, fk: str, mapping: DataFrame
) -> DataFrame:
    """Apply `remap_ids` to a nullable foreign key. Null keys bypass the join to avoid skew."""
    unlinked = children.where(F.col(fk).isNull()).withColumn("was", F.col(fk))
    return remap_ids(children.where(F.col(fk).isNotNull()), fk, mapping).unionByName(
        unlinked
    )


def moved(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Return only the rows that `remap_ids` would change, with the new id in `column`."""
    return (
        filter_by_ids(df, column, mapping.select("old_id"))
        .join(mapping.select("old_id", "new_id"), F.col(column) == F.col("old_id"))
        .withColumn(column, F.col("new_id"))
        .drop("old_id", "new_id")
    )


def _find_existing_ids(parents: DataFrame, keys: DataFrame) -> DataFrame:
    ids = prune_by_values(parents, "id", keys).select("id")
    return stage(ids.join(keys.toDF("id").distinct(), "id", "left_semi"))


def rekey(
    parents: DataFrame, children: DataFrame, fk: str, mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update parent ids and cascade to the foreign key `fk`; `was` holds the previous value.

    `mapping` has `old_id` and `new_id` for existing parents, and must keep their ids unique.
    """
    mapping = mapping.select("old_id", "new_id")
    return remap_ids(parents, "id", mapping), remap_nullable_foreign_key(
        children, fk, mapping
    )


def build_delete_mapping(parents: DataFrame, keys: DataFrame) -> DataFrame:
    """Build a mapping that nulls the parent ids in single-column `keys` and references to them."""
    return _find_existing_ids(parents, keys).selectExpr(
        "id AS old_id", "bigint(NULL) AS new_id"
    )


def cascade_delete(
    parents: DataFrame, children: DataFrame, fk: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the parents listed in single-column `keys` and the rows that reference them."""
    deleted_ids = _find_existing_ids(parents, keys)
    kept_children = children.join(deleted_ids.toDF(fk), fk, "left_anti").select(
        children.columns
    )
    return parents.join(deleted_ids, "id", "left_anti"), kept_children
