"""Bulk rekeys and deletes that cascade to referencing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import plain
from chipledger.operators.cascades import (
    cascade_delete,
    build_delete_mapping,
    moved,
    rekey,
)
from chipledger.operators.grouping import (
    count_by_text,
    union_with_labels,
    with_group_aggregates,
)
from chipledger.operators.screening import prune_by_values
from chipledger.plans.changes import feed
from chipledger.plans.changes.feed import PROCESSED_CHANGES
from chipledger.plans.ids import id_note
from chipledger.schema import (
    BIGINT,
    BREEDS,
    CHIPS,
    PETS,
    REGISTRY_CHANGES,
    SPECIES,
    STRING,
)
from chipledger.sources.edits import build_table_edit
from chipledger.sources.scratch import checkpoint_rows, stage
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, columns, read_verified

REKEY_REQUESTS = Table(
    "rekey_requests",
    columns(change_id=BIGINT, old_id=BIGINT, new_id=BIGINT, refused_for=STRING),
)


def validate_rekeys(chips: DataFrame, rekeys: DataFrame) -> DataFrame:
    """Return each existing chip's first rekey request, with any rejection reason in `refused_for`.

    All requests apply at once, so an id counts as in use even if its chip is being rekeyed.
    """
    ids = chips.select("id")
    requests = (
        rekeys.groupBy(F.col("chip_id").alias("old_id"))
        .agg(
            F.min("change_id").alias("change_id"),
            F.min_by("new_chip_id", "change_id").alias("new_id"),
        )
        .join(ids.toDF("old_id"), "old_id")
    )
    ids_in_use = ids.select(F.col("id").alias("wanted"), F.lit(True).alias("in_use"))
    # Requests without a valid id are rejected regardless of which group they fall into.
    requests_with_counts = with_group_aggregates(
        requests.withColumn("wanted", F.coalesce("new_id", F.lit(-1))),
        ["wanted"],
        {"askers": F.count("*")},
        spread_by=["old_id"],
        refine=lambda requested_ids: requested_ids.join(ids_in_use, "wanted", "left"),
    )
    reason = (
        F.when(F.col("new_id").isNull(), "not_null")
        .when(F.col("new_id") < 0, "unsigned")
        .when(F.col("in_use"), "id_in_use")
        .when(F.col("askers") > 1, "id_contested")
    )
    return requests_with_counts.select(
        "change_id", "old_id", "new_id", reason.alias("refused_for")
    )


def count_pets_per_catalog_row(
    species: DataFrame, breeds: DataFrame, pets: DataFrame
) -> DataFrame:
    """Count the `pets` that match each species and breed row by normalized name."""
    breed_counts = checkpoint_rows(count_by_text(pets, ["species", "breed"], "pets"))
    species_counts = breed_counts.groupBy("plain_species").agg(
        F.sum("pets").alias("pets")
    )
    species = species.withColumn("plain_species", plain("name"))
    species_lookup = species.select(F.col("id").alias("species_id"), "plain_species")
    breeds = breeds.withColumn("plain_breed", plain("name")).join(
        species_lookup, "species_id", "left"
    )
    counts_by_table = {
        SPECIES.name: species.join(species_counts, "plain_species", "left"),
        BREEDS.name: breeds.join(
            breed_counts, ["plain_species", "plain_breed"], "left"
        ),
    }
    output_exprs = ("id", "name", "coalesce(pets, 0) AS pets")
    return union_with_labels(
        {
            name: rows.selectExpr(*output_exprs)
            for name, rows in counts_by_table.items()
        },
        "table_name",
    )


def _commit_id_mapping(
    snapshot: Snapshot, mapping: DataFrame, appends: dict[Table, DataFrame]
) -> DataFrame:
    """Apply an id mapping to chips and pets and commit it with `appends`. Null deletes a chip.

    Returns a union of both tables: each row's old id, its current chip id, and if that changed.
    """
    rewrites = {
        table: build_table_edit(
            snapshot, table, moved(snapshot.read_keyed(table), column, mapping)
        ).rewrite
        for table, column in ((CHIPS, "id"), (PETS, "chip_id"))
    }
    snapshot.commit(rewrites, append=appends, progress=id_note(snapshot, CHIPS))
    chips, pets = rekey(snapshot.read(CHIPS), snapshot.read(PETS), "chip_id", mapping)
    chips = chips.where(F.isnotnull("id"))
    results_by_table = {
        CHIPS.name: chips.selectExpr(
            "was AS old_id", "id AS chip_id", "id != was AS is_new"
        ),
        PETS.name: pets.selectExpr(
            "id AS old_id", "chip_id", "NOT chip_id <=> was AS is_new"
        ),
    }
    return union_with_labels(results_by_table, "table_name")


def commit_species_deletes(snapshot: Snapshot, changes: DataFrame) -> Snapshot:
    """Apply the feed's pending species deletes, cascading to their breeds."""
    deletes = feed.get_pending_changes(snapshot, changes, feed.DELETE_SPECIES)
    if deletes.isEmpty():
        return snapshot
    species, breeds = cascade_delete(
        snapshot.read(SPECIES),
        snapshot.read(BREEDS),
        "species_id",
        deletes.select("species_id"),
    )
    return snapshot.commit(
        {SPECIES: species, BREEDS: breeds}, append={PROCESSED_CHANGES: deletes}
    )


def rekey_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rekey chips in bulk, and cascade the new ids to the pets that reference them.

    Every request is recorded in `REKEY_REQUESTS`, with the reason if rejected. Later runs
    process only new feed rows, so no rekey is applied twice.
    """
    snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
    rekeys = feed.get_pending_changes(
        snapshot, read_verified(spark, data_dir, REGISTRY_CHANGES), feed.REKEY_CHIP
    )
    referenced_ids = rekeys.select(F.explode(F.array("chip_id", "new_chip_id")))
    requests = stage(
        validate_rekeys(
            prune_by_values(snapshot.read_keyed(CHIPS), "id", referenced_ids), rekeys
        )
    )
    accepted = requests.where(F.col("refused_for").isNull())
    result = _commit_id_mapping(
        snapshot, accepted, {REKEY_REQUESTS: requests, PROCESSED_CHANGES: rekeys}
    )
    return result.withColumnRenamed("is_new", "rekeyed")


def delete_set_null(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete chips in bulk, and set `chip_id` to null on the pets that reference them.

    Later runs process only new feed rows, so a chip that reuses a deleted id is not deleted.
    """
    snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
    changes = read_verified(spark, data_dir, REGISTRY_CHANGES)
    deletes = feed.get_pending_changes(snapshot, changes, feed.DELETE_CHIP)
    delete_mapping = build_delete_mapping(
        snapshot.read_keyed(CHIPS), deletes.select("chip_id")
    )
    result = _commit_id_mapping(snapshot, delete_mapping, {PROCESSED_CHANGES: deletes})
    return result.withColumnsRenamed({"old_id": "id", "is_new": "unlinked"})


def delete_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete species and their breeds, and report how many pets match each catalog row.

    Pets store their species and breed as free text, so they are left unchanged.
    """
    before = Snapshot.open(spark, target).start_from(data_dir, SPECIES, BREEDS, PETS)
    after = commit_species_deletes(
        before, read_verified(spark, data_dir, REGISTRY_CHANGES)
    )

    remaining_ids = union_with_labels(
        {t.name: after.read(t).select("id") for t in (SPECIES, BREEDS)}, "table_name"
    )
    return (
        count_pets_per_catalog_row(*map(before.read, (SPECIES, BREEDS, PETS)))
        .join(
            remaining_ids.withColumn("kept", F.lit(True)), ["table_name", "id"], "left"
        )
        .select(
            "table_name", "id", "name", F.col("kept").isNull().alias("removed"), "pets"
        )
    )
