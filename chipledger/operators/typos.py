"""Link strings at edit distance 1 (insertion, deletion or substitution) without comparing pairs.

Two strings differ by a substitution exactly when deleting the same position from both gives the
same *deletion variant*, and by an insertion exactly when one is a deletion variant of the other.
All strings that share such a variant are connected, so each is linked to just one, the *hub*.

Most strings have no match. Candidate keys are therefore first counted as hashes, and a string
itself is shuffled only when one of its hashes occurs more than once.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.screening import possibly_among
from chipledger.sources.scratch import stage, stage_and_measure
from chipledger.sources.task_sizes import small_tasks

_NUM_SEGMENTS = 4
_HASHES_PER_TASK = 1_000_000


def find_one_edit_edges(texts: DataFrame, min_length: int) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs at edit distance 1.

    `texts` has a unique bigint `id` and a unique `text`. Strings under `min_length` get no edges.
    """
    position_count = F.expr("zeroifnull(sum(stop - start + 1))")
    segments, max_variants = stage_and_measure(
        _find_candidate_segments(texts, min_length), position_count
    )
    variants = _deletion_variants(segments).withColumn(
        "digest", F.xxhash64("rest", "replaced_at")
    )
    candidates = possibly_among(
        variants, _find_duplicate_hashes(variants, "digest", max_variants), "digest"
    )
    # A variant is shared by at most one string per character and position, regardless of the row
    # count. The leading hash only speeds up the sort.
    variant_window = Window.partitionBy("digest", "rest", "replaced_at")
    hub_id = F.min(F.when(F.col("may_be_hub"), F.col("id"))).over(variant_window)
    return candidates.select(hub_id, "id").toDF("a", "b").where("a != b")


def _find_duplicate_hashes(rows: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return the hashes that occur more than once in `column`. `max_rows` bounds the input size."""
    with small_tasks(rows.sparkSession, math.ceil(max_rows / _HASHES_PER_TASK)):
        return stage(rows.groupBy(column).count().where("count > 1").select(column))


def _find_candidate_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the segments of each string outside of which it matches another string.

    A single edit falls within one segment, so only these need checking at every position. Each
    string is split twice: to match strings of equal length, and as the one that `is_longer` by a
    character. `start` and `stop` are the segment's 0-based, end-exclusive offsets in a string of
    the shorter `size`. A hash collision only keeps an extra segment that has no match.
    """
    signatures = (
        texts.withColumn("is_longer", F.explode(F.lit([False, True])))
        .withColumn("size", F.expr("length(text) - int(is_longer)"))
        .where(F.col("size") >= min_length)
        .withColumn("segment", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .withColumns(
            {
                "start": F.expr(f"int(size * segment DIV {_NUM_SEGMENTS})"),
                "stop": F.expr(f"int(size * (segment + 1) DIV {_NUM_SEGMENTS})"),
            }
        )
        .withColumn(
            "outline",
            F.expr(
                "xxhash64(size, segment, left(text, start), right(text, size - stop))"
            ),
        )
    )
    duplicate_hashes = _find_duplicate_hashes(
        signatures, "outline", 2 * _NUM_SEGMENTS * texts.count()
    )
    # Use an inner join, because Spark would push a semi join ahead of the Bloom filter.
    candidates = possibly_among(signatures, duplicate_hashes, "outline").join(
        duplicate_hashes, "outline"
    )
    return candidates.select("id", "text", "is_longer", "start", "stop")


def _deletion_variants(segments: DataFrame) -> DataFrame:
    """Generate the deletion variant for each position in a segment, plus the original string once.

    Insertions are grouped under `replaced_at` 0. Longer strings that share a variant there are
    connected only through the string equal to that variant, so none of them may be the hub.
    """
    positions = F.explode(
        F.expr("sequence(start + int(is_longer), stop + int(is_longer))")
    )
    # Deleting either of two equal adjacent characters gives the same variant, so count it once.
    is_duplicate = (
        "is_longer AND at > start + 1 AND substr(text, at, 1) = substr(text, at - 1, 1)"
    )
    deletions = segments.withColumn("at", positions).where(~F.expr(is_duplicate))
    # Position `start` lies before the segment and is a sentinel for no deletion.
    return deletions.selectExpr(
        "id",
        "if(at = start, text, overlay(text, '', at, 1)) AS rest",
        "if(at = start OR is_longer, 0, at) AS replaced_at",
        "NOT is_longer AS may_be_hub",
    )
