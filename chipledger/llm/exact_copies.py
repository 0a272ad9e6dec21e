"""Exact deduplication by most-significant-digit radix partitioning.

Texts are first grouped by length. Each pass splits every unresolved group by its next chunk of
bytes, and a group is resolved once it has a single member or no bytes remain. Texts are therefore
duplicates only if all their bytes compare equal; the result does not depend on a digest.

Most texts are unique after the first chunk, so only that prefix is shuffled, and those texts are
resolved during the scan. The chunk size then grows with each pass, so long texts need few passes,
and only the remaining bytes of unresolved texts are carried forward. Groups are counted by partial
aggregation and joined back on a salted key, so a group can hold any number of duplicates.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id, only
from chipledger.operators.grouping import union_all, with_group_aggregates
from chipledger.operators.screening import flagged_if_among
from chipledger.sources.scratch import Stage, stage, workspace
from chipledger.sources.tables import read_table

_WIDTH_GROWTH_FACTOR = 16
_MAX_WIDTH = 4 << 20

_TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from a text column."""
    # Six byte-level replacements take half the time of one regex, which has to decode the text.
    return reduce(F.replace, map(F.lit, " \t\n\v\f\r"), text)


def group_exact_duplicates(
    docs: DataFrame,
    normalize: _TextFunction = without_white_space,
    describe: Mapping[str, _TextFunction] | None = None,
    first_width: int = 128,
) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size` and `kept` for each row.

    Texts are duplicates if they are identical after `normalize`. `keep_id` identifies the group's
    text with the most code points, with ties broken by lowest id. `describe` maps extra output
    column names to functions of the normalised text. The first pass compares `first_width` bytes.

    Null texts are treated as empty, and empty texts are duplicates of each other. Rows without an
    id are dropped. Repeated rows each count as a group member. Empty input returns no rows.
    """
    if first_width < 1:
        raise ValueError("first_width must be positive")
    describe = describe or {}
    normalized = F.col("normal")
    extra_cols = [func(normalized).alias(name) for name, func in describe.items()]
    texts = (
        select_docs_with_id(docs)
        .withColumn("normal", normalize(F.col("text")))
        .select(
            F.struct("doc_id", *extra_cols).alias("row"),
            F.length("text").alias("code_points"),
            F.octet_length(normalized).cast("bigint").alias("group"),
            normalized.cast("binary").alias("rest"),
        )
    )
    with workspace(docs.sparkSession) as materialize:
        unique, unresolved = _split_unique_by_prefix(texts, first_width, materialize)
        resolved, width = [unique], first_width
        while not unresolved.isEmpty():
            width = min(width * _WIDTH_GROWTH_FACTOR, _MAX_WIDTH)
            regrouped = materialize(_split(unresolved, width, materialize))
            resolved.append(
                regrouped.where("settled").select("row", "keep_id", "group_size")
            )
            unresolved = regrouped.where("NOT settled").select(unresolved.columns)
        groups = stage(union_all(resolved))
    return groups.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        (F.col("row.doc_id") == F.col("keep_id")).alias("kept"),
        *(F.col("row")[name].alias(name) for name in describe),
    )


def _split_unique_by_prefix(
    rows: DataFrame, width: int, keep: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return results for rows unique by length and `width`-byte prefix, and the unresolved rows.

    Shared prefixes are applied to the scan as a Bloom filter of bounded size. A false positive
    sends a unique text to the next pass, but cannot separate duplicates or merge distinct texts.
    """
    prefixed = rows.withColumn(
        "opening", F.struct("group", F.substring("rest", 1, width))
    )
    shared_prefixes = prefixed.groupBy("opening").count().where("count > 1")
    flagged = flagged_if_among(prefixed, shared_prefixes, "opening", "is_open").drop(
        "opening"
    )
    staged = keep(flagged.withColumn("rest", F.when(F.col("is_open"), F.col("rest"))))
    unique = staged.where("NOT is_open")
    return (
        unique.selectExpr("row", "row.doc_id AS keep_id", "1L AS group_size"),
        staged.where("is_open").select(rows.columns),
    )


def _split(rows: DataFrame, width: int, keep: Stage) -> DataFrame:
    """Split each `group` by the first `width` bytes of `rest`, and drop those bytes."""
    digits = rows.withColumns(
        {
            "digit": F.substring("rest", 1, width),
            "rest": F.substr("rest", F.lit(width + 1)),
        }
    )
    # Order by length descending, then by id. A struct key would force a sort-based aggregation.
    rank = F.col("row.doc_id") - F.col("code_points") * F.lit(str(2**64)).cast(
        "decimal(20)"
    )
    aggregates = {"group_size": F.count("*"), "keep_id": F.min_by("row.doc_id", rank)}

    def assign_group_ids(groups: DataFrame) -> DataFrame:
        # Materialise the ids, since a retried task could generate different ones.
        return keep(groups.withColumn("part", F.monotonically_increasing_id()))

    grouped = with_group_aggregates(
        digits, ["group", "digit"], aggregates, ["row.doc_id"], assign_group_ids
    )
    is_resolved = (F.col("group_size") == 1) | (F.length("rest") == 0)
    return grouped.select(
        "row",
        "code_points",
        *aggregates,
        is_resolved.alias("settled"),
        F.col("part").alias("group"),
        F.when(~is_resolved, F.col("rest")).alias("rest"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row that `group_exact_duplicates` selects from each group, with all its columns."""
    return only(docs, group_exact_duplicates(docs).where("kept"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and select one to keep per group.

    `text_sha256` identifies the normalised text for other systems. It is not used for grouping.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    return group_exact_duplicates(
        docs, describe={"text_sha256": lambda text: F.sha2(text, 256)}
    )
