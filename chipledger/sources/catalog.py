"""Register stored tables in the Spark catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Sequence
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chipledger.sources import files


def is_namespace_owned_by(
    spark: SparkSession, namespace: str | None, root: str
) -> bool:
    """Return whether the namespace exists and is located at `root` itself, not at a copy of it."""
    if not (namespace and spark.catalog.databaseExists(namespace)):
        return False
    location = unquote(spark.catalog.getDatabase(namespace).locationUri)
    return files.qualify_path(spark, location) == files.qualify_path(spark, root)


def create_namespace(
    spark: SparkSession, root: str, namespace: str | None = None
) -> str:
    """Create the namespace for `root` if it does not exist, and return its name.

    The default name is derived from `root`. Raises ValueError if the namespace belongs to another
    folder, so a job cannot take over another registry's tables.
    """
    name = namespace or f"registry_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :root",
        args={"name": name, "root": root},
    )
    if not is_namespace_owned_by(spark, name, root):
        raise ValueError(f"namespace {name} belongs to another folder than {root}")
    return name


def get_keyed_table_name(table_name: str) -> str:
    """Return the name of the additional catalog table that exposes a table's layout keys."""
    return f"{table_name}_keyed"


def _build_glob_path(folders: Sequence[str]) -> str:
    """Build a single path matching exactly the given folders, using a glob if there are several."""
    if len(folders) == 1:
        return folders[0]
    prefix_length = commonprefix(list(folders)).rindex("/") + 1
    return f"{folders[0][:prefix_length]}{{{','.join(folder[prefix_length:] for folder in folders)}}}"


def repoint_table(spark: SparkSession, table_name: str, folders: Sequence[str]) -> None:
    """Set a catalog table's location to `folders`. Do nothing if the table is not registered."""
    if spark.catalog.tableExists(table_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            args={"name": table_name, "location": _build_glob_path(folders)},
        )


def publish_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    folders: Sequence[str],
    **options: str,
) -> None:
    """Create an external table with `schema` over `folders`, or set its location if it exists."""
    if spark.catalog.tableExists(table_name):
        repoint_table(spark, table_name, folders)
    else:
        spark.catalog.createTable(
            table_name, _build_glob_path(folders), "parquet", schema, **options
        )


def write_buckets(
    rows: DataFrame,
    staging_table: str,
    folder: str,
    key: str,
    buckets: int,
    **options: str | int,
) -> None:
    """Write one sorted file per bucket via `staging_table`, as bucketing requires `saveAsTable`."""
    writer = rows.repartition(buckets, key).write.format("parquet").options(**options)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(staging_table, path=folder)
    _drop_external_table(rows.sparkSession, staging_table)


def publish_buckets(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    folder: str,
    key: str,
    buckets: int,
) -> DataFrame:
    """Register and read the output of `write_buckets` as a table, so Spark knows its bucketing."""
    _drop_external_table(spark, table_name)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets:d} BUCKETS LOCATION :folder",
        args={"name": table_name, "folder": folder},
    )
    return spark.table(table_name)


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} is not an external table; dropping it could delete data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
