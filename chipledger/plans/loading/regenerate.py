"""Regeneration of a tagged load from the current catalogs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.defaults import AS_OF
from chipledger.functions.text import plain_value
from chipledger.operators.grouping import skew_join
from chipledger.operators.screening import has_prefix, prune_by_id_ranges
from chipledger.plans.changes.cascades import commit_species_deletes
from chipledger.plans.ids import highest_id_ever, id_before
from chipledger.plans.loading import catalogs, generator
from chipledger.plans.loading.bulk import checked_rows, commit_refusal
from chipledger.schema import CHIPS, PETS, REGISTRY_CHANGES
from chipledger.sources.edits import build_table_edit, removed
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import fingerprint, read_verified


def _generate_load(
    snapshot: Snapshot, row_count: int, tag: str, as_of: date
) -> DataFrame:
    catalog_data = catalogs.current_catalogs(snapshot, snapshot.root)
    serial_numbers = generator.serial_numbers(snapshot.spark, row_count).withColumn(
        "row_id", F.col("n")
    )
    chips = generator.generate_chips(serial_numbers, catalog_data, tag, as_of)
    return generator.generate_pets(chips, catalog_data, as_of)


def replace_load(
    snapshot: Snapshot,
    tag: str,
    as_of: date,
    first_chip_id: int | None,
    first_pet_id: int | None,
) -> DataFrame:
    """Replace a load's chips and their pets with one new pair per chip, and return the new pairs.

    The replacement is atomic, so an interruption or validation failure leaves the old load intact.
    Repeating the request with unchanged catalogs writes nothing and returns the same pairs.
    """
    step = f"regenerate {plain_value(tag)}"
    catalog_fingerprint = fingerprint(
        *map(snapshot.folders_of, catalogs.CATALOG_TABLES)
    )
    run_params = [
        tag,
        as_of.isoformat(),
        first_chip_id,
        first_pet_id,
        catalog_fingerprint,
    ]
    if (last_run := snapshot.progress.get(step)) and last_run["order"] == run_params:
        return generator.pair_listing(
            _generate_load(snapshot, last_run["size"], tag, as_of), *last_run["after"]
        )

    chips = snapshot.read_keyed(CHIPS)
    old_chips = chips.where(has_prefix(chips, "code", generator.code_prefix(tag)))
    old_chip_ids = old_chips.selectExpr("id AS chip_id")
    pets = prune_by_id_ranges(snapshot.read_keyed(PETS), "chip_id", old_chip_ids).where(
        F.isnotnull("chip_id")
    )
    old_pets = skew_join(pets, old_chip_ids, ["chip_id"], ["id"], "left_semi")

    row_count = old_chip_ids.count()
    last_chip_id = id_before(first_chip_id, highest_id_ever(snapshot, CHIPS))
    last_pet_id = id_before(first_pet_id, highest_id_ever(snapshot, PETS))
    pairs = _generate_load(snapshot, row_count, tag, as_of).withColumn(
        "chip_id", F.col("n") + last_chip_id
    )
    # No other chip uses this load's codes, and only a dangling foreign key can reference a new id.
    reference_data = {CHIPS: chips.limit(0)}
    new_chips, chip_violations = checked_rows(
        CHIPS, pairs, last_chip_id, reference_data, as_of
    )
    reference_data = {
        CHIPS: new_chips,
        PETS: snapshot.read(PETS).where(F.col("chip_id") > last_chip_id),
    }
    new_pets, pet_violations = checked_rows(
        PETS, pairs, last_pet_id, reference_data, as_of
    )

    last_ids = [last_chip_id, last_pet_id]
    if (violations := chip_violations.union(pet_violations)).count():
        commit_refusal(snapshot, step, violations)
    else:
        snapshot.commit(
            replace={
                CHIPS: build_table_edit(
                    snapshot, CHIPS, removed(old_chips), CHIPS.conform(new_chips)
                ).rewrite,
                PETS: build_table_edit(
                    snapshot, PETS, removed(old_pets), PETS.conform(new_pets)
                ).rewrite,
            },
            progress={
                step: {"order": run_params, "size": row_count, "after": last_ids}
            },
        )
    return generator.pair_listing(pairs, *last_ids)


def regenerate_tagged_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tag: str = "LOTE1",
    as_of: date = AS_OF,
    first_chip_id: int | None = None,
    first_pet_id: int | None = None,
) -> DataFrame:
    """Delete a tagged load of chips and pets, and regenerate it from the stored catalogs.

    Missing catalogs are loaded first, then species deletes from the change feed are applied.
    New ids exceed every id the table has ever held and start no lower than `first_chip_id` and
    `first_pet_id`. The generated pairs are returned even if validation prevents storing them.
    """
    snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, PETS)
    if missing := catalogs.missing_catalogs(snapshot):
        incoming = {table: table.empty(spark) for table in catalogs.CATALOG_TABLES}
        incoming |= catalogs.read_catalogs(spark, data_dir, missing)
        snapshot, _ = catalogs.load_catalogs(snapshot, incoming)
    snapshot = commit_species_deletes(
        snapshot, read_verified(spark, data_dir, REGISTRY_CHANGES)
    )
    return replace_load(snapshot, tag, as_of, first_chip_id, first_pet_id)
