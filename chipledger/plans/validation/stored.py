"""Data quality checks for stored tables, which may have been loaded without validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chipledger.defaults import AS_OF
from chipledger.operators.grouping import union_with_labels, union_all
from chipledger.operators.keys import orphans, unique_clashes
from chipledger.operators.rules import as_violations, find_violations
from chipledger.schema import CHIPS, PETS
from chipledger.sources.tables import Table, read_tables


def find_stored_violations(
    dfs_by_table: dict[Table, DataFrame], table: Table, as_of: date
) -> DataFrame:
    """Return all rule, unique key and foreign key violations in `table`, identified by row `id`."""
    df = dfs_by_table[table]
    violations = [find_violations(df, table.rules, ["id"], as_of)]
    if table.unique:
        duplicates_df = unique_clashes(df, df.limit(0), table.unique)
        violations.append(as_violations(duplicates_df, "unique", table.unique, ["id"]))
    if table.link:
        column, parent = table.link
        violations.append(
            as_violations(
                orphans(df, column, dfs_by_table[parent]), "foreign_key", column, ["id"]
            )
        )
    return union_all(violations)


def check_stored_tables(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the stored chips and pets that would fail insert validation on `as_of`, and why."""
    dfs_by_table = dict(zip((CHIPS, PETS), read_tables(spark, data_dir, CHIPS, PETS)))
    violations = {
        table.name: find_stored_violations(dfs_by_table, table, as_of)
        for table in dfs_by_table
    }
    return union_with_labels(violations, "table_name")
