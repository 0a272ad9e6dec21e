"""Set, change or clear pet-to-chip links, enforcing uniqueness and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.id_sets import IdSet, filter_by_ids
from chipledger.operators.links import resolve_link_requests
from chipledger.operators.ordering import numbered
from chipledger.operators.screening import prune_by_values
from chipledger.schema import CHIPS, LINK_CHANGES, PETS, STRING
from chipledger.sources.edits import build_table_edit
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import Rewrite, Snapshot
from chipledger.sources.tables import (
    define_append_only_table,
    define_processed_keys_table,
    read_verified,
)

LINK_CHANGES_QUARANTINE = define_append_only_table(
    "link_changes_quarantine", LINK_CHANGES.schema
).extended(rule=STRING)
_PROCESSED_LINK_CHANGES = define_processed_keys_table("seen_link_changes", "request_id")


def validate_link_changes(
    pets: DataFrame, chips: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return deduplicated requests for stored pets, each with the `rule` it violates, if any.

    A chip is never available if it doesn't exist or is linked to a pet with no requests. Requests
    for such a chip are rejected regardless of order, unless a requesting pet already links to it.
    """
    links = stage(
        filter_by_ids(pets, "id", requests.select("pet_id")).select("id", "chip_id")
    )
    chip_ids = requests.select("new_chip_id")
    requesting_pets = IdSet.of(links.select("id"))
    requested_chips = IdSet.of(chip_ids)
    flag_sources = {
        "exists": prune_by_values(chips, "id", chip_ids).selectExpr("id AS chip_id"),
        "is_kept": requesting_pets.outside(
            prune_by_values(pets, "chip_id", chip_ids), "id"
        ),
        "is_linked": links,
    }
    matched_requests = requesting_pets.inside(requests, "pet_id").distinct()
    for flag, df in flag_sources.items():
        ids = requested_chips.inside(df.select("chip_id"), "chip_id")
        matched_requests = IdSet.of(ids).flagged(matched_requests, "new_chip_id", flag)
    matched_requests = stage(
        matched_requests.withColumn(
            "may_be_taken", F.col("exists") & F.isnull("is_kept")
        )
    )

    candidates = (
        matched_requests.where("new_chip_id IS NULL OR may_be_taken OR is_linked")
        .select("request_id", "pet_id", "new_chip_id", "may_be_taken")
        .toDF("request", "child", "parent", "exists")
    )
    accepted = resolve_link_requests(candidates, links.toDF("child", "parent")).where(
        "granted"
    )
    validated = IdSet.of(accepted.select("request")).flagged(
        matched_requests, "request_id", "granted"
    )
    rule = F.when(
        F.isnull("granted"), F.when(F.col("exists"), "unique").otherwise("foreign_key")
    )
    return validated.select(*requests.columns, rule.alias("rule"))


def _rewrite_pet_links(state: Snapshot, links: DataFrame) -> Rewrite:
    """Build the rewrite that links each pet `id` in `links` to its `new_chip_id`."""
    links = stage(links)
    pets = filter_by_ids(state.read_keyed(PETS), "id", links.select("id")).join(
        links, "id"
    )
    relinked = pets.where("NOT chip_id <=> new_chip_id").withColumn(
        "chip_id", F.col("new_chip_id")
    )
    return build_table_edit(state, PETS, relinked).rewrite


def commit_link_changes(
    state: Snapshot, requests: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Commit pending requests; return the new snapshot and the pets with their request outcomes."""
    requests = state.unrecorded(requests, _PROCESSED_LINK_CHANGES)
    validated = validate_link_changes(
        state.read_keyed(PETS), state.read_keyed(CHIPS), requests
    )
    is_accepted = F.isnull("rule")
    outcomes = validated.groupBy(F.col("pet_id").alias("id")).agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count("rule").alias("refused"),
        F.max_by("new_chip_id", F.when(is_accepted, F.col("request_id"))).alias(
            "new_chip_id"
        ),
    )
    pets = (
        state.read(PETS)
        .join(outcomes, "id", "left")
        .fillna(0, ["accepted", "refused"])
        .withColumn("old_chip_id", F.col("chip_id"))
        .withColumn("chip_id", F.expr("if(accepted > 0, new_chip_id, chip_id)"))
    )
    appends = {
        LINK_CHANGES_QUARANTINE: validated.where(~is_accepted),
        _PROCESSED_LINK_CHANGES: requests,
    }
    links = outcomes.where("accepted > 0").select("id", "new_chip_id")
    return state.commit({PETS: _rewrite_pet_links(state, links)}, append=appends), pets


def match_unlinked_pets_and_chips(pets: DataFrame, chips: DataFrame) -> DataFrame:
    """Pair unlinked pets with unlinked chips, both in id order.

    Soft-deleted rows are excluded, but a soft-deleted pet's chip still counts as linked.
    """
    unlinked_pets = pets.where("chip_id IS NULL AND deleted = 0").selectExpr(
        "id AS pet_id"
    )
    active_chips = chips.where("deleted = 0").selectExpr("id AS chip_id", "code")
    unlinked_chips = active_chips.join(
        pets.select("chip_id").distinct(), "chip_id", "left_anti"
    )
    outcome = F.when(F.isnull("chip_id"), "waiting").when(F.isnull("pet_id"), "spare")
    return (
        numbered(unlinked_pets, "pair_no", ["pet_id"])
        .join(numbered(unlinked_chips, "pair_no", ["chip_id"]), "pair_no", "full")
        .withColumn("outcome", outcome.otherwise("assigned"))
    )


def relink_pet_chip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Set or clear pets' chips in request order, rejecting unknown or already linked chips.

    Rejected requests go to `LINK_CHANGES_QUARANTINE`. Reruns process and count only new requests.
    """
    state = Snapshot.open(spark, target).start_from(data_dir, PETS, CHIPS)
    _, pets = commit_link_changes(state, read_verified(spark, data_dir, LINK_CHANGES))
    changed_expr = "NOT chip_id <=> old_chip_id AS changed"
    return pets.selectExpr(
        "id", "old_chip_id", "chip_id", changed_expr, "accepted", "refused"
    )


def assign_spare_chips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign spare chips to pets without one; return the pairs and any unmatched pets or chips."""
    state = Snapshot.open(spark, target).start_from(data_dir, PETS, CHIPS)
    pairs = stage(match_unlinked_pets_and_chips(state.read(PETS), state.read(CHIPS)))
    assigned = pairs.where("outcome = 'assigned'").select("pet_id", "chip_id")
    state.commit({PETS: _rewrite_pet_links(state, assigned.toDF("id", "new_chip_id"))})
    return pairs
