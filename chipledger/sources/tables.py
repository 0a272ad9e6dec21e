"""Table definitions, and readers that load them from a data directory or a registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from chipledger.operators.grouping import union_all
from chipledger.operators.rules import Rule
from chipledger.operators.updates import set_by
from chipledger.sources import manifests
from chipledger.sources.arrangement import (
    WRITE_PARTITION,
    TableLayout,
    group_by_table_folder,
)

# A row's storage location: its `id` and its `file` ("" for files written without the table layout).
POSITION_COLUMN = "place"
# An id shared by up to 2**20 consecutive rows of one file, regardless of how a scan splits it.
SEGMENT_COLUMN = "stretch"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema from `name=type` pairs. Rules enforce NOT NULL, since Parquet does not."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class ForeignKey(NamedTuple):
    """A foreign key: `column` is null or references the `id` of a row in `parent`."""

    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, constraints and write options.

    `unique` names a column with a unique constraint. `is_set` deduplicates rows on write.
    `buckets` is the hash bucketing column and the number of files. `is_journal` means writes are
    never read individually, so they may be compacted. For each `updatable` column, a registry
    also stores the change that last set it. `rows_per_group` limits the size of Parquet row groups
    and pages, which a filter on sorted data can skip entirely.
    """

    name: str
    schema: StructType
    rules: tuple[Rule, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    unique: str | None = None
    link: ForeignKey | None = None
    partition_by: tuple[str, ...] = ()
    is_set: bool = False
    buckets: tuple[str, int] | None = None
    is_journal: bool = False
    updatable: tuple[str, ...] = ()
    arrangement: TableLayout | None = None
    rows_per_group: int | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The columns that an insert supplies: all but the generated `id`."""
        return [name for name in self.columns if name != "id"]

    @property
    def with_parent(self) -> list[Table]:
        """The tables used to validate an insert: this one and its foreign key parent, if any."""
        return [self, self.link.parent] if self.link else [self]

    @property
    def marked(self) -> Table:
        """This table with a `set_by` change-tracking column for each updatable column."""
        return self.extended(**dict.fromkeys(map(set_by, self.updatable), LongType()))

    @property
    def keyed(self) -> Table:
        """The `marked` table with its layout key columns added."""
        return self.marked.extended(**self.arrangement.key_types)

    def default(self, column: str) -> Column:
        """Return the value for a column omitted from an insert: its declared default, or null."""
        return F.lit(self.defaults.get(column)).cast(
            self.schema[column].dataType.simpleString()
        )

    def extended(self, **types: DataType) -> Table:
        """Return a copy with extra columns, which readers of the original schema don't see."""
        return replace(self, schema=StructType([*self.schema, *columns(**types)]))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name; raise if any is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {expected_type}"
            for column in self.schema
            if actual_types.get(column.name)
            != (expected_type := column.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df.select(self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame of this schema that Spark can prune from joins and unions."""
        nulls = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        ]
        return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the given Parquet paths with the declared schema."""
        return union_all(self._scans(spark, paths) or [self.empty(spark)])

    def read_in_stretches(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Like `read`, but add each row's segment id as `SEGMENT_COLUMN`."""
        segment_id = F.xxhash64(
            "_metadata.file_path", F.shiftright("_metadata.row_index", 20)
        )
        dfs = [
            scan.withColumn(SEGMENT_COLUMN, segment_id)
            for scan in self._scans(spark, paths)
        ]
        return union_all(
            dfs or [self.extended(**{SEGMENT_COLUMN: LongType()}).empty(spark)]
        )

    def _scans(self, spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
        return [
            spark.read.schema(self.schema).parquet(
                *folder_paths, recursiveFileLookup=bool(folder)
            )
            for folder, folder_paths in group_by_table_folder(paths).items()
        ]

    def read_keyed(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the `marked` table with `POSITION_COLUMN`, plus layout keys if any file has them."""

        def with_position(df: DataFrame, file_path: Column) -> DataFrame:
            return df.withColumn(
                POSITION_COLUMN, F.struct("id", file_path.alias("file"))
            )

        def read_table_folder(folder: str) -> DataFrame:
            reader = spark.read.schema(self.keyed.schema).option("basePath", folder)
            # The registry generates the last three path components, so they need no URL decoding.
            file_path = F.concat(
                F.lit(f"{folder}/"), F.substring_index("_metadata.file_path", "/", -3)
            )
            return with_position(reader.parquet(*paths_by_folder[folder]), file_path)

        paths_by_folder = group_by_table_folder(paths)
        dfs = [read_table_folder(folder) for folder in paths_by_folder if folder]
        if "" in paths_by_folder or not dfs:
            unkeyed_df = with_position(
                self.marked.read(spark, paths_by_folder.get("", [])), F.lit("")
            )
            if not dfs:
                return unkeyed_df
            dfs.append(
                self.arrangement.with_keys(unkeyed_df).withColumn(
                    WRITE_PARTITION, F.lit("")
                )
            )
        return union_all(dfs)


def define_append_only_table(name: str, schema: StructType) -> Table:
    """Define an append-only table, such as a quarantine, that is always read in full."""
    return Table(name, schema, is_journal=True)


def define_processed_keys_table(name: str, key: str) -> Table:
    """Define a table of the feed keys a job has already processed, so reruns can skip them."""
    return Table(name, columns(**{key: LongType()}), is_set=True, is_journal=True)


def resolve_table_paths(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[list[str]]:
    """Return each table's manifest paths, falling back to the `NAME.parquet` file or directory."""
    manifest_paths = manifests.load(spark, data_dir).folders
    return [
        manifest_paths.get(table.name, [f"{data_dir}/{table.name}.parquet"])
        for table in tables
    ]


def fingerprint(*table_paths: Sequence[str]) -> list[str]:
    """Fingerprint tables by their paths. Any write changes the result; relocation does not."""
    return ["/".join(path.split("/")[-2:]) for paths in table_paths for path in paths]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables. For a registry, all come from the same, latest snapshot."""
    tables_with_paths = zip(tables, resolve_table_paths(spark, data_dir, *tables))
    return [table.read(spark, paths) for table, paths in tables_with_paths]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def read_keyed(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Like `read_tables`, but include the extra columns used for file pruning in a registry."""
    tables_with_paths = list(zip(tables, resolve_table_paths(spark, data_dir, *tables)))
    if not any(any(group_by_table_folder(paths)) for _, paths in tables_with_paths):
        return [table.read(spark, paths) for table, paths in tables_with_paths]
    return [table.read_keyed(spark, paths) for table, paths in tables_with_paths]


def get_verified_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Resolve paths and validate the schema, so a missing column is never persisted as null."""
    [paths] = resolve_table_paths(spark, data_dir, table)
    if external_paths := group_by_table_folder(paths).get(""):
        table.conform(spark.read.parquet(*external_paths))
    return paths


def read_verified(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table after validating its schema with `get_verified_paths`."""
    return table.read(spark, get_verified_paths(spark, data_dir, table))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream; raise if the table or one of its columns is missing.

    Registry tables are rejected because their files get rewritten, and a stream would treat
    every rewritten row as new.
    """
    if table.name in manifests.load(spark, data_dir).folders:
        raise ValueError(
            f"{data_dir} is a registry; stream {table.name} from where it arrives"
        )
    read_verified(spark, data_dir, table)
    reader = spark.readStream.schema(table.schema)
    # By default, Spark skips files modified more than a week before the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # The file stream source accepts a single file only if its path is a glob.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")
