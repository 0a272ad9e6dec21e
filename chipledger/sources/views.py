"""Views and lookup functions over declared tables, defined in SQL so a catalog can store them."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import Template

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chipledger.sources import catalog, manifests
from chipledger.sources.arrangement import is_arranged
from chipledger.sources.tables import Table, read_keyed


@dataclass(frozen=True)
class View:
    """A Spark SQL `query` that references each of its `tables` as `$name`.

    `keyed_query` is an equivalent query that scans less data, used if the tables have layout keys.
    """

    name: str
    tables: tuple[Table, ...]
    query: str
    keyed_query: str | None = None

    def over(self, *dfs: DataFrame) -> DataFrame:
        """Run the view's query with the given DataFrames in place of its tables."""
        dfs_by_name = {
            table.name: df for table, df in zip(self.tables, dfs, strict=True)
        }
        query = self.keyed_query if all(map(is_arranged, dfs)) else None
        sql = Template(query or self.query).substitute(
            {name: f"{{{name}}}" for name in dfs_by_name}
        )
        return dfs[0].sparkSession.sql(sql, **dfs_by_name)

    def store(self, spark: SparkSession, registry: str) -> str | None:
        """Create or replace the view in a registry's namespace, and return its qualified name.

        The view is visible to other sessions and reflects changes to its tables. This is a no-op
        unless the directory is a registry whose tables are in the catalog.
        """
        namespace = _get_registry_namespace(spark, registry)
        if self.keyed_query and (
            keyed_tables := _get_published_tables(
                spark, namespace, self.tables, keyed=True
            )
        ):
            sql = Template(self.keyed_query).substitute(keyed_tables)
        elif published_tables := _get_published_tables(spark, namespace, self.tables):
            sql = Template(self.query).substitute(published_tables)
        else:
            return None
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{self.name} AS {sql}")
        return f"{namespace}.{self.name}"

    def publish(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """`store` the view if possible, then register and read a temp view of the same name."""
        if qualified_name := self.store(spark, data_dir):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {self.name} AS SELECT * FROM {qualified_name}"
            )
        else:
            df = self.over(*read_keyed(spark, data_dir, *self.tables))
            df.createOrReplaceTempView(self.name)
        return spark.table(self.name)


@dataclass(frozen=True)
class Lookup:
    """A SQL table function that takes a string `wanted` and references keyed `tables` as `$name`.

    The argument is bound as a value, which protects `query` from SQL injection.
    """

    name: str
    tables: tuple[Table, ...]
    query: str

    def store(self, spark: SparkSession, registry: str) -> str:
        """Create or replace the function in a registry's namespace; return its qualified name."""
        namespace = _get_registry_namespace(spark, registry)
        if not (
            keyed_tables := _get_published_tables(
                spark, namespace, self.tables, keyed=True
            )
        ):
            raise ValueError(f"{registry} has not published the tables of {self.name}")
        name = f"{namespace}.{self.name}"
        sql = Template(self.query).substitute(keyed_tables)
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {name}(wanted STRING) RETURNS TABLE RETURN {sql}"
        )
        return name


def _get_published_tables(
    spark: SparkSession,
    namespace: str | None,
    tables: Iterable[Table],
    keyed: bool = False,
) -> dict[str, str]:
    """Map table names to qualified names, or return `{}` if any is missing from the catalog."""
    names = {table.name: f"{namespace}.{table.name}" for table in tables}
    if keyed:
        names = {
            short_name: catalog.get_keyed_table_name(name)
            for short_name, name in names.items()
        }
    return (
        names
        if namespace and all(map(spark.catalog.tableExists, names.values()))
        else {}
    )


def _get_registry_namespace(spark: SparkSession, registry: str) -> str | None:
    namespace = manifests.load(spark, registry).namespace
    return (
        namespace if catalog.is_namespace_owned_by(spark, namespace, registry) else None
    )


def list_stored_views(spark: SparkSession, registry: str) -> dict[str, str]:
    """Map the name of each of a registry's catalog views to its qualified name."""
    if not (namespace := _get_registry_namespace(spark, registry)):
        return {}
    views = spark.sql(f"SHOW VIEWS IN {namespace}").collect()
    return {v.viewName: f"{namespace}.{v.viewName}" for v in views if not v.isTemporary}


def drop_stored_views(spark: SparkSession, registry: str, names: Iterable[str]) -> None:
    """Drop the named views that exist in a registry, along with their session temp views."""
    views = list_stored_views(spark, registry)
    for name in views.keys() & {name.lower() for name in names}:
        spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", args={"name": views[name]})
        try:
            spark.table(name)
        except AnalysisException:
            # Any temp view of this name referenced the dropped view, not another registry's.
            spark.catalog.dropTempView(name)
