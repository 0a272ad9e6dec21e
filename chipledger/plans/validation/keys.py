"""Key constraint checks for stored tables and feeds. Valid data produces an empty report."""

from pyspark.sql import DataFrame, SparkSession

from chipledger import schema
from chipledger.operators.grouping import union_with_labels
from chipledger.operators.keys import orphans, primary_key_faults, unique_clashes
from chipledger.sources.tables import ForeignKey, Table, read_keyed, read_table

_PRIMARY_KEYS = {
    schema.CHIPS: ("id",),
    schema.PETS: ("id",),
    schema.CHIP_INTAKE: ("row_id",),
    schema.PET_INTAKE: ("row_id",),
    schema.TAG_ATTEMPTS: ("call_id", "attempt"),
    schema.RUN_TIMES: ("measurement_id", "run"),
}
_INTAKE_TARGETS = {schema.CHIP_INTAKE: schema.CHIPS, schema.PET_INTAKE: schema.PETS}
_FOREIGN_KEYS = {
    schema.PETS: schema.PETS.link,
    schema.PET_INTAKE: schema.PETS.link,
    schema.TAG_ATTEMPTS: ForeignKey("chip_id", schema.CHIPS),
    schema.BREEDS: schema.BREEDS.link,
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys, single or composite, including exact duplicate rows."""

    def find_key_violations(table: Table) -> DataFrame:
        key_cols = _PRIMARY_KEYS[table]
        second_key = key_cols[1] if len(key_cols) > 1 else "NULL"
        return primary_key_faults(
            read_table(spark, data_dir, table), key_cols
        ).selectExpr(
            f"{key_cols[0]} AS key1", f"int({second_key}) AS key2", "rule", "row_count"
        )

    return union_with_labels(
        {table.name: find_key_violations(table) for table in _PRIMARY_KEYS},
        "table_name",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming chip codes and chip references that already exist or repeat in the intake."""

    def find_conflicts(intake: Table) -> DataFrame:
        table = _INTAKE_TARGETS[intake]
        [existing] = read_keyed(spark, data_dir, table)
        incoming = (
            read_table(spark, data_dir, intake)
            .select("row_id", table.unique)
            .distinct()
        )
        return unique_clashes(incoming, existing, table.unique).selectExpr(
            "row_id", f"string({table.unique}) AS bad_value", "in_stored", "offers"
        )

    return union_with_labels(
        {intake.name: find_conflicts(intake) for intake in _INTAKE_TARGETS},
        "table_name",
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a nonexistent chip or species."""

    def read_references(child: Table) -> DataFrame:
        references = read_table(spark, data_dir, child).select(
            child.columns[0], _FOREIGN_KEYS[child].column
        )
        is_feed = "id" not in child.columns
        return (references.distinct() if is_feed else references).toDF(
            "row_key", "missing_id"
        )

    def find_orphan_rows(parent: Table) -> DataFrame:
        """Check all child tables in a single join so the parent table is read only once."""
        children = [
            child
            for child, foreign_key in _FOREIGN_KEYS.items()
            if foreign_key.parent is parent
        ]
        references = union_with_labels(
            {child.name: read_references(child) for child in children}, "table_name"
        )
        orphan_rows = orphans(
            references, "missing_id", read_table(spark, data_dir, parent)
        )
        return orphan_rows.select(references.columns)

    return find_orphan_rows(schema.CHIPS).union(find_orphan_rows(schema.SPECIES))
