"""Upserts of incoming chips into the chips table, keyed by code."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.text import plain
from chipledger.operators.grouping import top_n_per_group, union_with_labels
from chipledger.operators.keys import possible_holders
from chipledger.operators.ordering import with_new_ids
from chipledger.operators.rules import violates_any_rule, breaches
from chipledger.plans.loading.batches import get_quarantine_table
from chipledger.plans.validation.rows import was_omitted, with_defaults
from chipledger.schema import CHIP_INTAKE, CHIPS
from chipledger.sources.edits import build_table_edit
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import read_verified


def merge_by_code(chips: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid `incoming` rows into chip updates and inserts, using the latest row per code.

    An existing chip retains its id, its spelling of the code and the values of omitted columns.
    """
    incoming = incoming.select(
        "row_id", "omitted", *CHIPS.value_columns, plain("code").alias("value")
    )
    latest_rows = stage(
        top_n_per_group(incoming, ["value"], [F.desc("row_id")], 1, "rank")
    )

    update_columns = [column for column in CHIPS.value_columns if column != "code"]
    new_values = {
        column: F.when(~was_omitted(column), F.col("offer")[column]).otherwise(
            F.col(column)
        )
        for column in update_columns
    }
    merge_source = latest_rows.select(
        "value", "row_id", "omitted", F.struct(*update_columns).alias("offer")
    )
    matched = possible_holders(chips, "code", latest_rows).join(merge_source, "value")
    updated = stage(matched.withColumns(new_values).select("row_id", *chips.columns))

    unmatched = latest_rows.join(
        updated.select("row_id").distinct(), "row_id", "left_anti"
    )
    inserted = with_new_ids(
        unmatched.select("row_id", *CHIPS.value_columns), chips, ["row_id"]
    )
    return updated.drop("row_id"), CHIPS.conform(inserted)


def upsert_chips_by_code(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Upsert chips from the intake by code, and quarantine invalid rows."""
    snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS)
    incoming = with_defaults(read_verified(spark, data_dir, CHIP_INTAKE), CHIPS)
    is_invalid = violates_any_rule(CHIPS.rules, as_of)

    quarantine_table = get_quarantine_table(CHIP_INTAKE)
    rejected = snapshot.unrecorded(
        incoming.where(is_invalid), quarantine_table
    ).distinct()
    updated, inserted = merge_by_code(
        snapshot.read_keyed(CHIPS), incoming.where(~is_invalid)
    )
    snapshot = snapshot.commit(
        replace={CHIPS: build_table_edit(snapshot, CHIPS, updated, inserted).rewrite},
        append={
            quarantine_table: rejected.withColumn(
                "breaches", breaches(CHIPS.rules, as_of)
            )
        },
    )
    ids_by_outcome = {
        "updated": updated.select("id"),
        "inserted": inserted.select("id"),
    }
    merged = snapshot.read(CHIPS).join(
        union_with_labels(ids_by_outcome, "outcome"), "id", "left"
    )
    return merged.fillna("kept", ["outcome"])
