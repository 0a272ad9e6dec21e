"""Atomic commits across a folder of Parquet tables.

Parquet files are immutable, and overwriting a folder deletes the old data before the new data is
ready. Each write therefore goes to a new folder, and a job commits by saving a single manifest
that lists the paths of every table. A job that fails before committing leaves no changes visible
to readers, and older versions remain readable.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chipledger.sources import catalog, files, manifests
from chipledger.sources.arrangement import (
    COMPRESSION,
    WRITE_PARTITION,
    group_by_table_folder,
)
from chipledger.sources.regrouping import repartition_for_rewrite
from chipledger.sources.scratch import resolve_output_folder, stage
from chipledger.sources.tables import Table, get_verified_paths
from chipledger.sources.task_sizes import small_scans

log = logging.getLogger(__name__)

MAX_WRITES_BEFORE_COMPACTION = 16
_PAGES_PER_ROW_GROUP = 16


class Rewrite(NamedTuple):
    """A table's next version: the unchanged paths in `kept`, plus any `rows` to write.

    `is_ordered` indicates that rows for a range-partitioned table are already clustered by range.
    """

    kept: list[str]
    rows: DataFrame | None
    is_ordered: bool = False


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables under `root` at one version, isolated from later commits."""

    spark: SparkSession
    root: str
    manifest: manifests.Manifest
    is_trial: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None, version: int | None = None
    ) -> Snapshot:
        """Open the given or latest version under `root`, or a dry-run folder if `root` is unset.

        Opening the latest version also syncs the catalog table locations, in case its writer
        failed between saving the manifest and updating the catalog.
        """
        folder = resolve_output_folder(spark, root)
        snapshot = cls(
            spark, folder, manifests.load(spark, folder, version), is_trial=not root
        )
        if version is None:
            snapshot._repoint(snapshot.manifest.folders)
        return snapshot

    @property
    def version(self) -> int:
        """The version number, equal to the number of commits so far."""
        return self.manifest.version

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata committed with the tables, so a restarted job knows where to resume."""
        return self.manifest.progress

    def folders_of(self, table: Table) -> list[str]:
        """Return a table's active data paths (write folders or paths within them), oldest first."""
        return self.manifest.folders.get(table.name, [])

    def read(self, table: Table, writes: slice = slice(None)) -> DataFrame:
        """Read a table or a slice of its writes. The result is empty if it was never written."""
        return table.read(self.spark, self.folders_of(table)[writes])

    def read_keyed(self, table: Table) -> DataFrame:
        """Read a table with the extra columns needed for lookups and edits."""
        return table.read_keyed(self.spark, self.folders_of(table))

    def holding(self, *tables: Table) -> Snapshot:
        """Check that the tables exist and return self, so a mistyped root is not read as empty."""
        if missing := [table.name for table in tables if not self.folders_of(table)]:
            raise ValueError(
                f"{self.root} is not a registry with {' and '.join(missing)}"
            )
        return self

    def unrecorded(self, feed_df: DataFrame, processed_keys_table: Table) -> DataFrame:
        """Return feed rows whose key is not yet in the first column of `processed_keys_table`.

        Duplicates may remain: rows are deduplicated only when the anti join runs, to avoid skew.
        """
        if not self.folders_of(processed_keys_table):
            return feed_df
        join_key = processed_keys_table.columns[0]
        return stage(
            feed_df.dropDuplicates([join_key]).join(
                self.read(processed_keys_table), join_key, "left_anti"
            )
        )

    def start_from(self, data_dir: str, *tables: Table) -> Snapshot:
        """Initialize each missing table from the table of the same name in `data_dir`."""
        return self.start_as_copies(data_dir, {table: table for table in tables})

    def copy_from(self, data_dir: str, *tables: Table) -> Snapshot:
        """Like `start_from`, but copy the data and apply the table layout even in a dry run."""
        return dataclasses.replace(self, is_trial=False).start_from(data_dir, *tables)

    def start_as_copies(
        self, data_dir: str, source_tables: Mapping[Table, Table]
    ) -> Snapshot:
        """Initialize each missing table from its source table in `data_dir`.

        The data is copied to isolate the registry from later changes to that folder. A dry run is
        never reopened, so it only references the source paths. Columns the source lacks are null.
        """
        folders = {}
        for table, source_table in source_tables.items():
            if self.folders_of(table):
                continue
            paths = get_verified_paths(self.spark, data_dir, source_table)
            if self.is_trial:
                folders[table.name] = [
                    files.qualify_path(self.spark, path) for path in paths
                ]
            else:
                target_table = dataclasses.replace(table, schema=source_table.schema)
                folders[table.name] = [self._copy(target_table, paths)]
        return self._next_version(folders) if folders else self

    def create(self, *tables: Table) -> Snapshot:
        """Create each missing table as an empty table with its declared schema."""
        return self.commit(
            {t: t.empty(self.spark) for t in tables if not self.folders_of(t)}
        )

    def commit(
        self,
        replace: Mapping[Table, DataFrame | Rewrite] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        progress: Mapping[str, Any] | None = None,
        is_ordered: bool = False,
    ) -> Snapshot:
        """Write the given tables in parallel, then commit them atomically.

        A journal table that has accumulated too many writes is compacted along with its new rows.
        `is_ordered` indicates that rows for range-partitioned tables are already ordered by range.
        """
        if not (replace or append or progress):
            return self
        rewrites = {
            table: (
                replacement
                if isinstance(replacement, Rewrite)
                else Rewrite([], replacement)
            )
            for table, replacement in (replace or {}).items()
        }
        for table, df in (append or {}).items():
            if self._is_fragmented(table):
                rewrites[table] = Rewrite([], self.read(table).union(table.conform(df)))
            else:
                rewrites[table] = Rewrite(self.folders_of(table), df)

        def apply_rewrite(table: Table) -> list[str]:
            retained_paths, df, is_clustered = rewrites[table]
            if df is None:
                return retained_paths
            return [*retained_paths, self._write(table, df, is_ordered or is_clustered)]

        # Keep scan tasks small, because unshuffled rows are sorted by the task that reads them.
        with small_scans(self.spark), ThreadPoolExecutor(len(rewrites) or 1) as pool:
            futures = {
                table.name: pool.submit(
                    inheritable_thread_target(self.spark)(apply_rewrite), table
                )
                for table in rewrites
            }
        folders = {name: future.result() for name, future in futures.items()}
        return self._next_version(
            folders, progress={**self.progress, **(progress or {})}
        )

    def publish(self, *tables: Table, namespace: str | None = None) -> Snapshot:
        """Register tables in a catalog namespace. Later commits keep their locations up to date."""
        namespace = namespace or self.manifest.namespace
        namespace = catalog.create_namespace(self.spark, self.root, namespace)
        for table in tables:
            name = f"{namespace}.{table.name}"
            paths = self.folders_of(table)
            base_paths = list(group_by_table_folder(paths))
            recursive_lookup = str(any(base_paths))
            catalog.publish_table(
                self.spark,
                name,
                table.schema,
                paths,
                recursiveFileLookup=recursive_lookup,
            )
            if base_paths == [f"{self.root}/{table.name}"]:
                keyed_name_and_schema = (
                    catalog.get_keyed_table_name(name),
                    table.keyed.schema,
                )
                catalog.publish_table(
                    self.spark, *keyed_name_and_schema, paths, basePath=base_paths[0]
                )
        if namespace == self.manifest.namespace:
            return self
        return self._next_version({}, namespace=namespace)

    def _is_fragmented(self, table: Table) -> bool:
        return (
            table.is_journal
            and len(self.folders_of(table)) >= MAX_WRITES_BEFORE_COMPACTION
        )

    def _copy(self, table: Table, paths: list[str]) -> str:
        if not table.arrangement:
            return self._write(table, table.read(self.spark, paths), label="start")
        df = repartition_for_rewrite(
            table.read_in_stretches(self.spark, paths), table.arrangement.folder
        )
        with small_scans(self.spark):
            return self._write(table, df, is_ordered=True, label="start")

    def _write(
        self,
        table: Table,
        df: DataFrame,
        is_ordered: bool = False,
        label: str | None = None,
    ) -> str:
        write_id = uuid4().hex[:12]
        write_name = f"{label or f'v{self.version + 1}'}-{write_id}"
        if table.arrangement:
            folder = f"{self.root}/{table.name}/{WRITE_PARTITION}={write_name}"
            stored_table = (
                table.marked if set(table.marked.columns) <= set(df.columns) else table
            )
            table.arrangement.write(stored_table.conform(df), folder, is_ordered)
            return folder
        folder = f"{self.root}/{table.name}/{write_name}"
        df = table.conform(df).distinct() if table.is_set else table.conform(df)
        options = {"compression": COMPRESSION}
        if table.rows_per_group:
            options["parquet.block.row.count.limit"] = table.rows_per_group
            options["parquet.page.row.count.limit"] = (
                table.rows_per_group // _PAGES_PER_ROW_GROUP
            )
        if table.buckets:
            staging_table = f"{self.manifest.namespace}.{table.name}_{write_id}"
            catalog.write_buckets(df, staging_table, folder, *table.buckets, **options)
        else:
            writer = df.write.options(**options)
            writer.parquet(folder, partitionBy=list(table.partition_by) or None)
        return folder

    def _next_version(
        self, folders: dict[str, list[str]], **manifest_updates: Any
    ) -> Snapshot:
        all_folders = self.manifest.folders | folders
        manifest = dataclasses.replace(
            self.manifest,
            version=self.version + 1,
            folders=all_folders,
            **manifest_updates,
        )
        manifests.save(self.spark, self.root, manifest)
        log.info(
            "%s is at version %d; changed: %s",
            self.root,
            manifest.version,
            sorted(folders),
        )
        snapshot = dataclasses.replace(self, manifest=manifest)
        snapshot._repoint(folders)
        return snapshot

    def _repoint(self, folders: Mapping[str, list[str]]) -> None:
        namespace = self.manifest.namespace
        if folders and catalog.is_namespace_owned_by(self.spark, namespace, self.root):
            for name, paths in folders.items():
                catalog.repoint_table(self.spark, f"{namespace}.{name}", paths)
                if all(group_by_table_folder(paths)):
                    keyed_name = catalog.get_keyed_table_name(f"{namespace}.{name}")
                    catalog.repoint_table(self.spark, keyed_name, paths)
