"""Diff two snapshots of a table without joining their unchanged parts.

Rows are first compared by a two-byte *fingerprint*, which detects nearly all changes. The rest are
reduced to one checksum per *block* of consecutive ids, which catches fingerprint collisions. Both
are aggregated map-side, so only the flagged rows and blocks are ever shuffled. The probability of
missing a changed block is one in 2**64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.grouping import union_with_labels
from chipledger.operators.id_sets import IdSet


def _null_safe_hash(columns: list[str]) -> Column:
    """Hash the columns together with their null flags, since `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _find_changed_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `id` whose fingerprints differ, using eight bigints per 32 consecutive ids."""
    df = union_with_labels(dict(enumerate((before, after))), "_side")
    hashes = df.select(
        "id", "_side", _null_safe_hash(before.columns).alias("digest")
    ).selectExpr(
        "id & -32 AS start",
        "int(id & 31) DIV 4 AS word",
        "shiftleft(digest & 65535, int(id & 3) * 16) AS mark",
        "shiftleft(1L, int(id & 31) + 32 * _side) AS seat",
    )
    words = F.array(*(F.expr(f"bit_xor(if(word = {n}, mark, 0))") for n in range(8)))
    # The fingerprints of duplicate rows would cancel out under XOR.
    has_duplicates = F.expr("count(*) > bit_count(bit_or(seat)) AS has_repeats")
    return (
        hashes.groupBy("start")
        .agg(words.alias("words"), has_duplicates)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(31))))
        .where("has_repeats OR (shiftright(words[at >> 2], at % 4 * 16) & 65535) != 0")
        .selectExpr("start + at AS id")
    )


def find_changed_blocks(
    before: DataFrame, after: DataFrame, block_bits: int = 10
) -> DataFrame:
    """Return each `block` (`id >> block_bits`) in which the two snapshots differ."""
    return (
        before.unionByName(after)
        .groupBy(F.shiftright("id", block_bits).alias("block"))
        .agg(F.bit_xor(_null_safe_hash(before.columns)).alias("difference"))
        .where("difference != 0")
        .select("block")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, block_bits: int = 10
) -> DataFrame:
    """Return one row per `id` and `column_name` whose `old_value` and `new_value` strings differ.

    Ids are unique in each snapshot, and a missing row counts as all nulls. `outcome` says whether
    the row was inserted, removed or changed. String comparison is exact and null-safe.
    """
    ids = IdSet.of(_find_changed_ids(before, after))
    remaining = (ids.outside(df, "id") for df in (before, after))
    blocks = IdSet.of(find_changed_blocks(*remaining, block_bits))
    value_cols = [column for column in before.columns if column != "id"]

    def select_candidates(df: DataFrame, side: str) -> DataFrame:
        with_block = df.withColumn("_block", F.shiftright("id", block_bits))
        flagged = ids.flagged(
            blocks.flagged(with_block, "_block", "_by_block"), "id", "_by_mark"
        )
        return flagged.where("_by_mark OR _by_block").select(
            "id", F.struct(*value_cols).alias(side)
        )

    def build_comparison(column: str) -> Column:
        old, new = (F.col(side)[column].cast("string") for side in ("old", "new"))
        name = F.lit(column).alias("column_name")
        return F.struct(name, old.alias("old_value"), new.alias("new_value"))

    outcome = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "removed")
    return (
        select_candidates(before, "old")
        .join(select_candidates(after, "new"), "id", "full")
        .where("NOT old <=> new")
        .withColumn("outcome", outcome.otherwise("changed"))
        .select("id", "outcome", F.inline(F.array(*map(build_comparison, value_cols))))
        .where("NOT old_value <=> new_value")
        .select("id", "column_name", "outcome", "old_value", "new_value")
    )
