"""Ordered, atomic inserts of incoming batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.operators.grouping import skew_join
from chipledger.operators.id_sets import IdSet, filter_by_ids, deduplicate_rows
from chipledger.operators.ordering import get_max_id, numbered
from chipledger.operators.rules import as_violations
from chipledger.plans.ids import id_before
from chipledger.plans.validation.inserts import OFFER_KEYS, Insert
from chipledger.plans.validation.rows import with_defaults
from chipledger.schema import (
    BIGINT,
    BOOLEAN,
    VIOLATIONS_TYPE,
    CHIP_INTAKE,
    CHIPS,
    PET_INTAKE,
    PETS,
)
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import (
    Table,
    columns,
    define_append_only_table,
    read_table,
    read_verified,
)


def get_quarantine_table(intake: Table) -> Table:
    """Return the table of rejected intake rows, each with its own violations in `breaches`."""
    return define_append_only_table(
        f"{intake.name}_quarantine", intake.schema
    ).extended(breaches=VIOLATIONS_TYPE)


def get_validation_results_table(intake: Table) -> Table:
    """Return the table that records each processed intake row's result and assigned `id`."""
    schema = columns(row_id=BIGINT, batch_id=BIGINT, accepted=BOOLEAN, id=BIGINT)
    return define_append_only_table(f"{intake.name}_verdicts", schema)


def _with_violations(df: DataFrame, violations: DataFrame) -> DataFrame:
    """Attach each row's violations, at most one per rule, using a single shuffle."""
    violation_structs = violations.selectExpr(
        "row_id", "struct(rule, column_name, bad_value) AS breach"
    )
    violations_array = F.sort_array(F.collect_set("breach")).alias("breaches")
    return (
        df.selectExpr("row_id", "struct(*) AS offer")
        .unionByName(violation_structs, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.first("offer", ignorenulls=True).alias("offer"), violations_array)
        .select("offer.*", "breaches")
    )


def _split_new_and_late_rows(
    snapshot: Snapshot, incoming: DataFrame, intake: Table
) -> tuple[DataFrame, DataFrame]:
    """Return rows of new batches and unseen late rows of processed batches, both deduplicated."""
    results_table = get_validation_results_table(intake)
    if not snapshot.folders_of(results_table):
        return deduplicate_rows(incoming, "row_id"), incoming.limit(0)
    closed_batches = (
        snapshot.read(results_table).selectExpr("batch_id", "true AS closed").distinct()
    )
    unprocessed = snapshot.unrecorded(incoming, results_table)
    flagged_rows = stage(
        skew_join(unprocessed, closed_batches, ["batch_id"], ["row_id"], "left")
    )
    late_rows = snapshot.unrecorded(
        flagged_rows.where("closed"), get_quarantine_table(intake)
    )
    return flagged_rows.where("closed IS NULL"), late_rows


def insert_batches(
    snapshot: Snapshot,
    incoming: DataFrame,
    intake: Table,
    table: Table,
    as_of: date,
    last_id: int,
) -> Snapshot:
    """Append the valid batches in `incoming` with ids after `last_id`, and quarantine the rest.

    Accepted rows, quarantined rows and validation results are committed atomically. Rows that
    already have a result are skipped, so restarts are idempotent. A row that arrives after its
    batch was processed cannot be added to it, and is quarantined without a validation result.
    """
    new_rows, late_rows = _split_new_and_late_rows(
        snapshot, with_defaults(incoming, table), intake
    )
    existing = {
        related_table: snapshot.read_keyed(related_table)
        for related_table in table.with_parent
    }
    if table.link:
        foreign_key, parent = table.link
        existing[parent] = filter_by_ids(
            existing[parent], "id", new_rows.select(foreign_key)
        )
    insert = Insert(new_rows, table, existing, as_of)
    violations = stage(insert.own_violations())
    conflicting_batches, conflicts = insert.outrun_batches(
        violations.select("batch_id").distinct()
    )

    failed_batch_ids = IdSet.of(
        violations.select("batch_id").union(conflicting_batches)
    )
    accepted = numbered(
        failed_batch_ids.outside(new_rows, "batch_id"), "id", OFFER_KEYS, after=last_id
    )
    rejected = failed_batch_ids.inside(new_rows, "batch_id")
    processed = accepted.unionByName(rejected, allowMissingColumns=True)
    quarantined = intake.conform(rejected).union(intake.conform(late_rows))
    all_violations = violations.union(conflicts).union(
        as_violations(late_rows, "batch_closed", "batch_id", OFFER_KEYS)
    )
    return snapshot.commit(
        append={
            table: accepted,
            get_quarantine_table(intake): _with_violations(quarantined, all_violations),
            get_validation_results_table(intake): processed.withColumn(
                "accepted", F.isnotnull("id")
            ),
        },
        is_ordered=table.arrangement.ranged_by == "id",
    )


def _load_intake(
    snapshot: Snapshot,
    data_dir: str,
    intake: Table,
    table: Table,
    as_of: date,
    first_id: int | None,
) -> DataFrame:
    incoming = read_verified(snapshot.spark, data_dir, intake)
    snapshot = snapshot.start_from(data_dir, *table.with_parent)
    last_id = id_before(first_id, get_max_id(snapshot.read(table)))
    return insert_batches(snapshot, incoming, intake, table, as_of, last_id).read(
        get_validation_results_table(intake)
    )


def load_chip_batches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    first_id: int | None = None,
) -> DataFrame:
    """Validate and insert batches of new chips, and return each row's validation result and id.

    Ids continue from the maximum existing id and start no lower than `first_id`.
    """
    return _load_intake(
        Snapshot.open(spark, target), data_dir, CHIP_INTAKE, CHIPS, as_of, first_id
    )


def load_pet_batches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    first_id: int | None = None,
) -> DataFrame:
    """Insert batches of new pets, enforcing a valid, one-to-one foreign key to chips.

    Ids continue from the maximum existing id and start no lower than `first_id`.
    """
    return _load_intake(
        Snapshot.open(spark, target), data_dir, PET_INTAKE, PETS, as_of, first_id
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all chip intake rows, including exact duplicates."""
    return numbered(
        read_table(spark, data_dir, CHIP_INTAKE).select("row_id", "code"), "n"
    )
