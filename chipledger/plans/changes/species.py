"""Rekey species and cascade the new ids to their breeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.cascades import rekey
from chipledger.operators.grouping import skew_join, union_with_labels
from chipledger.operators.handovers import IdTransfers
from chipledger.schema import BREEDS, MAX_SPECIES_ID, SPECIES, SPECIES_REKEYS, STRING
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import define_append_only_table, read_verified

_REKEY_RESULT_SCHEMA = SPECIES_REKEYS.extended(refused_for=STRING).schema
REKEY_RESULTS = define_append_only_table("species_rekey_verdicts", _REKEY_RESULT_SCHEMA)


def _is_in_range() -> Column:
    return F.col("new_species_id").between(0, MAX_SPECIES_ID)


def resolve_species_id_transfers(
    species: DataFrame, requests: DataFrame
) -> IdTransfers:
    """Resolve rekey requests into species id transfers. Requests must already be deduplicated."""
    valid_requests = requests.where(
        _is_in_range() & F.expr("new_species_id != species_id")
    )
    id_changes = valid_requests.select("request_id", "species_id", "new_species_id")
    return IdTransfers.decide(species, id_changes.toDF("request", "old_id", "new_id"))


def _with_rejection_reasons(
    requests: DataFrame, species: DataFrame, transfers: IdTransfers
) -> DataFrame:
    """Add a `refused_for` column with each request's rejection reason, if any."""
    keyed_requests = requests.withColumn("id", F.col("species_id"))
    resolved_requests = transfers.to_stored_ids(keyed_requests, "id", "request_id")
    stored = species.selectExpr("id", "true AS found")
    accepted = transfers.events.where("arrives").selectExpr(
        "request AS request_id", "arrives"
    )
    reason = (
        F.when(F.isnull("found"), "not_found")
        .when(F.isnull("new_species_id"), "not_null")
        .when(~_is_in_range(), "out_of_range")
        .when(F.expr("arrives IS NULL AND new_species_id != species_id"), "id_in_use")
    )
    return (
        skew_join(resolved_requests, stored, ["id"], ["request_id"], "left")
        .join(accepted, "request_id", "left")
        .withColumn("refused_for", reason)
    )


def rekey_species_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rekey species in request order and cascade each change to their breeds.

    An orphaned breed keeps its foreign key and belongs to any species that takes that id. Each
    request is recorded in `REKEY_RESULTS` with its rejection reason, if any, and is not reprocessed.
    """
    state = Snapshot.open(spark, target).start_from(data_dir, SPECIES, BREEDS)
    requests = read_verified(spark, data_dir, SPECIES_REKEYS)
    requests = state.unrecorded(requests, REKEY_RESULTS).distinct()
    stored = state.read(SPECIES)
    transfers = resolve_species_id_transfers(stored, requests)
    species, breeds = rekey(
        stored, state.read(BREEDS), "species_id", transfers.destinations
    )
    state.commit(
        replace={SPECIES: species, BREEDS: breeds},
        append={REKEY_RESULTS: _with_rejection_reasons(requests, stored, transfers)},
    )
    reports_by_table = {
        SPECIES.name: species.selectExpr(
            "was AS old_id", "name", "id AS species_id", "was"
        ),
        BREEDS.name: breeds.selectExpr("id AS old_id", "name", "species_id", "was"),
    }
    report = union_with_labels(reports_by_table, "table_name")
    return report.withColumn("rekeyed", F.expr("species_id != was")).drop("was")
