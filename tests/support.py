"""Helpers for building tables and comparing results."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chipledger import schema
from chipledger.jobs import Job, equivalent_sql
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table

# Force production-style plans on small data by disabling partition coalescing and auto-broadcasts.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
INPUT_TABLES = {
    table.name: table
    for table in (
        *(schema.PETS, schema.CHIPS, schema.AUDIT_LOG),
        *(schema.CHIP_INTAKE, schema.PET_INTAKE, schema.REGISTRY_CHANGES),
        *(
            schema.TAG_ATTEMPTS,
            schema.RUN_TIMES,
            schema.LINK_CHANGES,
            schema.SPECIES_REKEYS,
        ),
        *(schema.SITES, schema.SPECIES, schema.BREEDS, schema.NAME_CATALOG),
    )
}


def normalize_text(text: str | None) -> str | None:
    """Lowercase the text and strip accents and trailing spaces, without using Spark."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower().replace("ς", "σ"))
    return "".join(c for c in decomposed if not unicodedata.combining(c)).rstrip(" ")


def append_rows(data_dir: str | Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table as one Parquet file. Missing columns are filled with nulls."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name].schema))
    pq.write_table(table, table_dir / f"part-{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Tables not provided are created empty."""
    for name in INPUT_TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from `data_dir` without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deduplicate_rows(rows: list[dict], key: str) -> list[dict]:
    """Deduplicate and sort feed rows by `key`."""
    return sorted({row[key]: row for row in rows}.values(), key=lambda row: row[key])


def create_dataframe(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def stored(spark: SparkSession, target: str, table: Table) -> list[dict]:
    """Read a table's rows from a fresh snapshot of the registry at `target`."""
    return rows_of(Snapshot.open(spark, target).read(table))


def collect_as_dict(frame: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that keys are unique."""
    rows = rows_of(frame)
    values_by_key = {row[key]: row[value] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def to_multiset(rows: list[dict]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            (k, f"{v + 0:.12g}" if isinstance(v, float) else v)
            for k, v in sorted(row.items())
        )
        for row in rows
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    surplus = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not surplus and not missing
    ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def load_implants(data_dir: str) -> list[dict]:
    """Join pets to their chips without Spark, adding `gap` (age at implant in days)."""
    chips_by_id = {chip["id"]: chip for chip in load_rows(data_dir, "chips")}
    implants = []
    for pet in load_rows(data_dir, "pets"):
        if chip := chips_by_id.get(pet["chip_id"]):
            has_dates = chip["implanted_on"] and pet["born_on"]
            age_days = (
                (chip["implanted_on"] - pet["born_on"]).days if has_dates else None
            )
            implants.append(chip | pet | {"pet_id": pet["id"], "gap": age_days})
    return implants


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> int:
    """Assert that column names, types and rows match the job's SQL, and return the row count."""
    actual = result_df.toArrow()
    expected = query(data_dir, equivalent_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _iter_executed_plan_nodes(rows: DataFrame) -> Iterator:
    """Collect the DataFrame and iterate over the nodes of its executed plan."""

    def walk_plan(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        else:
            yield node
            children = node.children()
            for i in range(children.size()):
                yield from walk_plan(children.apply(i))

    fresh_df = rows.select("*")
    fresh_df.collect()
    return walk_plan(fresh_df._jdf.queryExecution().executedPlan())


def get_scan_metrics(rows: DataFrame, table: Table) -> Counter:
    """Collect the DataFrame and return the number of `files` and `rows` scanned from `table`."""
    counts = Counter()
    metric_names = {"files": "numFiles", "rows": "numOutputRows"}
    for scan in (
        node
        for node in _iter_executed_plan_nodes(rows)
        if node.nodeName().startswith("Scan parquet")
    ):
        if f"/{table.name}" in scan.relation().location().rootPaths().head().toString():
            counts += {
                key: scan.metrics().apply(name).value()
                for key, name in metric_names.items()
            }
    return counts


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Collect the DataFrame and count the records written by shuffles that include `column`."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_executed_plan_nodes(rows)
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


def assert_scalable(rows: DataFrame) -> None:
    """Fail on keyless joins, row-at-a-time Python UDFs and unpartitioned windows (except top-k)."""
    plan = plan_of(rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@contextmanager
def only_scalable_plans():
    """Run `assert_scalable` on every `checkpoint`, `toArrow` and `write` in this context."""

    def with_plan_check(action):
        def wrapper(rows):
            assert_scalable(rows)
            return action(rows)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield
