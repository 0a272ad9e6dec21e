"""Filter rows by exact membership in a large set of ids, without shuffling the rows.

The ids are stored as a bitmap with one row per *block* of 512 consecutive ids, so a table of 100
million sequential ids needs about 20 MB regardless of how many are in the set. The bitmap is
broadcast only up to a size limit. Sets that span more blocks fall back to a regular join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.grouping import skew_join
from chipledger.operators.screening import prune_by_values
from chipledger.sources.scratch import stage, stage_and_measure

MAX_BLOCKS = 1 << 20
_WORDS_PER_BLOCK = 8


def _bitmap_address_sql(column: str) -> tuple[str, str, str]:
    """Return SQL for an id's block, its word index in that block, and its bitmask in that word."""
    id_ = f"`{column}`"
    return f"({id_} >> 9)", f"int(({id_} >> 6) & 7)", f"shiftleft(1L, int({id_} & 63))"


@dataclass(frozen=True)
class IdSet:
    """A set of non-null bigint ids. When `is_bitmap` is true, lookups need no shuffle."""

    _members: DataFrame
    is_bitmap: bool

    @classmethod
    def of(cls, ids: DataFrame, max_blocks: int = MAX_BLOCKS) -> IdSet:
        """Build a set from a single-column DataFrame. `max_blocks` doesn't affect results."""
        ids, (block, word, bit) = ids.toDF("_member").dropna(), _bitmap_address_sql(
            "_member"
        )
        words = (
            F.expr(f"bit_or(if({word} = {n}, {bit}, 0))")
            for n in range(_WORDS_PER_BLOCK)
        )
        bitmap = ids.groupBy(F.expr(f"{block} AS _member")).agg(
            F.array(*words).alias("_words")
        )
        bitmap, num_blocks = stage_and_measure(bitmap, F.count("*"))
        return (
            cls(bitmap, True)
            if num_blocks <= max_blocks
            else cls(stage(ids.distinct()), False)
        )

    def inside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is in the set."""
        return self._joined(df, column, "left_semi").select(df.columns)

    def outside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is null or not in the set: the complement of `inside`."""
        return self._joined(df, column, "left_anti").select(df.columns)

    def flagged(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is true where `column` is in the set and null otherwise."""
        is_member = F.when(F.isnotnull("_member"), True).alias(flag_col)
        return self._joined(df, column, "left").select(*df.columns, is_member)

    def _joined(self, df: DataFrame, column: str, how: str) -> DataFrame:
        if not self.is_bitmap:
            members = self._members.withColumn(column, F.col("_member"))
            return skew_join(df, members, [column], df.columns, how)
        block, word, bit = _bitmap_address_sql(column)
        is_set = F.expr(f"{block} = _member AND (_words[{word}] & {bit}) != 0")
        return df.join(F.broadcast(self._members), is_set, how)


def filter_by_ids(stored: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return rows whose `column` is in single-column `ids`, pruning irrelevant registry files."""
    return IdSet.of(ids).inside(prune_by_values(stored, column, ids), column)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows. Full rows are shuffled only if their bigint `key` is duplicated."""
    keyed = df.withColumn("_key", F.coalesce(key, F.lit(0)))
    duplicate_keys = IdSet.of(
        keyed.groupBy("_key").count().where("count > 1").select("_key")
    )
    deduplicated = stage(duplicate_keys.inside(keyed, "_key").distinct())
    return duplicate_keys.outside(keyed, "_key").union(deduplicated).drop("_key")
