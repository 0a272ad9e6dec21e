"""Prepend the tags from successful calls to the chips' notes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.grouping import top_n_per_group, with_group_aggregates
from chipledger.operators.id_sets import filter_by_ids
from chipledger.plans.audit.log import build_log_appends
from chipledger.schema import AUDIT_LOG, CHIPS, MAX_NOTES_LENGTH, TAG_ATTEMPTS
from chipledger.sources.edits import build_table_edit
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import define_processed_keys_table, read_verified

APPLIED_ATTEMPTS = define_processed_keys_table("applied_attempts", "attempt_id")

# The shortest tag has an empty label, which bounds the number of tags that fit in the notes.
_MAX_TAGS = MAX_NOTES_LENGTH // len("[ T1] ")


def _collect_candidate_tags(attempts: DataFrame) -> DataFrame:
    """Reduce each chip's attempts to a bounded list of `tags` with the same effect.

    A null label resets the notes, so attempts before the last reset are ignored. After it the notes
    only grow: once a tag doesn't fit, no later tag of the same length does. So for each length
    only the first few tags can apply, which leaves under a thousand for even the busiest chip.
    """
    tag = F.concat(
        F.lit("["), "label", F.lit(" T"), F.col("attempt").cast("string"), F.lit("] ")
    )
    tags = (
        attempts.where(F.col("error_code").isNull() & F.col("chip_id").isNotNull())
        .select(F.col("chip_id").alias("id"), "attempt_id", tag.alias("tag"))
        .distinct()
    )
    last_reset_id = F.max(F.when(F.col("tag").isNull(), F.col("attempt_id")))
    tags_since_reset = (
        with_group_aggregates(
            tags, ["id"], {"wiped_at": last_reset_id}, spread_by=["attempt_id"]
        )
        .where(F.col("wiped_at").isNull() | (F.col("attempt_id") >= F.col("wiped_at")))
        .withColumn("length", F.coalesce(F.length("tag"), F.lit(0)))
    )
    return (
        top_n_per_group(
            tags_since_reset, ["id", "length"], ["attempt_id"], _MAX_TAGS, "rank"
        )
        .where(F.col("rank") * F.col("length") <= MAX_NOTES_LENGTH)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("attempt_id", "tag")))["tag"].alias(
                "tags"
            )
        )
    )


def _prepend_tag(notes: Column, tag: Column) -> Column:
    tagged = F.concat(tag, F.coalesce(notes, F.lit("")))
    return F.when(F.length(tagged) > MAX_NOTES_LENGTH, notes).otherwise(tagged)


def apply_tags(chips: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the chips whose notes change, newest tag first. Tags that don't fit are skipped."""
    notes = F.aggregate("tags", "notes", _prepend_tag)
    referenced_chips = filter_by_ids(chips, "id", attempts.select("chip_id"))
    tagged = referenced_chips.join(_collect_candidate_tags(attempts), "id").where(
        ~notes.eqNullSafe(F.col("notes"))
    )
    return tagged.withColumn("notes", notes).drop("tags")


def commit_tags(snapshot: Snapshot, attempts: DataFrame) -> Snapshot:
    """Apply and log the attempts that have not been processed yet."""
    attempts = snapshot.unrecorded(attempts, APPLIED_ATTEMPTS)
    tagged = apply_tags(snapshot.read_keyed(CHIPS), attempts)
    return snapshot.commit(
        replace={CHIPS: build_table_edit(snapshot, CHIPS, tagged).rewrite},
        append={APPLIED_ATTEMPTS: attempts, **build_log_appends(snapshot, attempts)},
    )


def tag_notes_with_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the tagging calls to the chips' notes, and record every attempt in the audit log.

    Prepending a tag is not idempotent, so the notes, the log and the attempt ids are committed
    together, and later runs skip those attempts.
    """
    snapshot = Snapshot.open(spark, target).start_from(data_dir, CHIPS, AUDIT_LOG)
    snapshot = commit_tags(snapshot, read_verified(spark, data_dir, TAG_ATTEMPTS))
    return snapshot.read(CHIPS).select("id", "notes")
