"""Commit single-value updates and diff committed registry versions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF, BREZAL
from chipledger.functions.literals import single_row_df
from chipledger.operators.differences import diff_snapshots
from chipledger.operators.grouping import union_with_labels
from chipledger.operators.rules import first_violated_rule
from chipledger.operators.screening import prune_by_values
from chipledger.plans.feeds import commit_feeds
from chipledger.schema import CHIPS, PETS
from chipledger.sources import files
from chipledger.sources.edits import build_table_edit
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table

_TABLES = {table.name: table for table in (CHIPS, PETS)}


def commit_value(
    state: Snapshot,
    table: Table,
    row_id: int,
    column: str,
    value: str | None,
    as_of: date = AS_OF,
) -> Snapshot:
    """Commit a new value, given as a string, for one row. Only that row's file is rewritten.

    Raises ValueError if the value violates a rule. An unknown id or unchanged value updates no rows.
    """
    if column not in table.updatable:
        raise ValueError(f"the column must be one of {', '.join(table.updatable)}")
    new_value = F.lit(value).try_cast(table.schema[column].dataType)
    request = single_row_df(state.spark).select(
        F.lit(row_id).cast("bigint").alias("id"), new_value.alias("value")
    )
    rules = [
        replace(r, column="value")
        for r in table.rules
        if r.column == column and r.on_update
    ]
    is_null, violated_rule = request.select(
        F.isnull("value"), first_violated_rule(rules, as_of)
    ).first()
    if is_null and value is not None:
        raise ValueError(f"{value!r} is no value for {column}")
    if violated_rule:
        raise ValueError(f"the new {column} breaks the rule {violated_rule}")

    row = prune_by_values(state.read_keyed(table), "id", request.select("id")).where(
        F.col("id") == row_id
    )
    changed = row.where(~F.col(column).eqNullSafe(new_value)).withColumn(
        column, new_value
    )
    return state.commit({table: build_table_edit(state, table, changed).rewrite})


def read_unshared_files(snapshot: Snapshot, other: Snapshot, table: Table) -> DataFrame:
    """Read the table's files that are in `snapshot` but not in `other`. Files are immutable."""
    paths = files.exclude_paths(
        snapshot.spark, snapshot.folders_of(table), other.folders_of(table)
    )
    return table.read(snapshot.spark, paths)


def compute_version_diff(old: Snapshot, new: Snapshot) -> DataFrame:
    """Run `diff_snapshots` on chips and pets, labeled by `table_name`. Shared files aren't read."""
    diffs = {
        name: diff_snapshots(
            read_unshared_files(old, new, table), read_unshared_files(new, old, table)
        )
        for name, table in _TABLES.items()
    }
    return union_with_labels(diffs, "table_name")


def set_value(
    spark: SparkSession,
    registry: str,
    table: str = CHIPS.name,
    row_id: int | None = None,
    column: str | None = None,
    value: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update one column of a stored chip or pet, commit it, and return the diff."""
    if table not in _TABLES or row_id is None:
        raise ValueError(f"name a row id and one of the tables {', '.join(_TABLES)}")
    before = Snapshot.open(spark, registry).holding(_TABLES[table])
    after = commit_value(before, _TABLES[table], row_id, column, value, as_of)
    return compute_version_diff(before, after)


def diff_versions(
    spark: SparkSession, registry: str, old: int | None = None, new: int | None = None
) -> DataFrame:
    """List the chip and pet values that were inserted, removed or changed between two versions.

    Each commit increments the version, and version 0 is the empty registry. `new` defaults to the
    latest version, and `old` to the version before `new`.
    """
    latest = Snapshot.open(spark, registry).version
    new = latest if new is None else new
    old = new - 1 if old is None else old
    if not (0 <= old <= latest and 0 <= new <= latest):
        raise ValueError(f"{registry} has the versions 0 to {latest}")
    return compute_version_diff(
        *(Snapshot.open(spark, registry, version) for version in (old, new))
    )


def compare_registry_versions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    chip_id: int = 7,
    site: str = BREZAL,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest all feeds, then update one chip's site, and return the diff for each step.

    `new_version` is 2 for changes from the feeds and 3 for the site update.
    """
    initial = Snapshot.open(spark, target).copy_from(data_dir, CHIPS, PETS)
    after_feeds = commit_feeds(initial, data_dir, as_of)
    after_update = commit_value(after_feeds, CHIPS, chip_id, "site", site, as_of)
    diffs = {
        2: compute_version_diff(initial, after_feeds),
        3: compute_version_diff(after_feeds, after_update),
    }
    return union_with_labels(diffs, "new_version")
