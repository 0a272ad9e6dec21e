"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices.

Lines are compared by a normalised *key*: the line with leading and trailing ASCII whitespace
trimmed and A-Z lowercased. A `LineIndex` stores each key as the first 128 bits of its SHA-256.

A frequent line is reduced to one row per task before the shuffle and then joined on both hash and
document id, so it causes no skew. Texts are shuffled once, to join them with the line numbers to
drop. Only built-in functions are used.
"""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id
from chipledger.llm.line_index import LineIndex
from chipledger.operators.grouping import union_all
from chipledger.sources.scratch import stage, workspace
from chipledger.sources.tables import read_table

_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and `n_dropped` per row.

    A key of at least `min_length` code points is owned by the smallest `doc_id` that contains it.
    That document keeps every line with the key, and all other documents drop theirs. The corpus is
    added to a new index in `batches` id ranges; the number of batches doesn't affect the result.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Lines are never truncated. Duplicate rows count as the same document, so they aren't
    deduplicated against each other and produce duplicate results. Rows with a null id are dropped.
    Empty input returns an empty DataFrame.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    texts = select_docs_with_id(docs)
    index = LineIndex.open(docs.sparkSession)
    index_runs = []
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(_hash_lines(texts, min_length))
        for batch, batch_filter in enumerate(_id_ranges(lines, batches)):
            index, index_run = index.add(batch, lines.where(batch_filter))
            index_runs.append(index_run)
        return _remove_lines(
            texts, stage(_find_duplicate_lines(lines, union_all(index_runs)))
        )


def dedup_next_batch(
    docs: DataFrame, batch: str | int, index_dir: str, min_length: int = 10
) -> DataFrame:
    """Incrementally deduplicate one `batch` like `dedup_lines`, using the index in `index_dir`.

    A key seen in an earlier batch stays owned by that batch, regardless of document ids. Rerunning
    a batch under the same name is idempotent: it returns the same rows and adds nothing to the
    index, so this is safe to use in `foreachBatch`.
    """
    texts = select_docs_with_id(docs)
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(_hash_lines(texts, min_length))
        _, index_run = LineIndex.open(docs.sparkSession, index_dir).add(batch, lines)
        return _remove_lines(texts, stage(_find_duplicate_lines(lines, index_run)))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id`, `line_no` and `line_hash` for each line whose key meets `min_length`."""
    stripped = F.col("stripped")
    # `lower` is much faster, but also changes non-ASCII letters, so only use it on ASCII lines.
    key = F.when(
        F.octet_length(stripped) == F.length(stripped), F.lower(stripped)
    ).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("stripped", F.btrim("line", F.lit(_WHITE_SPACE)))
        .where(F.length(stripped) >= min_length)
        .select(
            "doc_id",
            "line_no",
            F.unhex(F.sha2(key, 256).substr(1, 32)).alias("line_hash"),
        )
    )


def _id_ranges(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Return filters for up to `n_ranges` ascending id ranges with roughly equal line counts."""
    doc_id = F.col("doc_id")
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = (
        lines.agg(F.percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [F.lit(True)]
    inner_ranges = [
        (doc_id > low) & (doc_id <= high)
        for low, high in pairwise(boundaries)
        if low < high
    ]
    return [doc_id <= boundaries[0], *inner_ranges, doc_id > boundaries[-1]]


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """For each `doc_id`, collect into `lost` the line numbers whose key another document owns."""
    duplicates = lines.join(owners.hint("merge"), ["line_hash", "doc_id"], "anti")
    return duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("lost"))


def _remove_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines listed in `duplicates` from each text.

    `duplicates` grows with the corpus, so it is never broadcast. A shuffle hash join avoids a sort.
    """
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    return (
        texts.join(duplicates.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", F.array_except(line_numbers, F.coalesce("lost", F.array())))
        .select(
            "doc_id",
            F.array_join(
                F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
            ).alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        )
    )


def find_repeated_lines(
    spark: SparkSession, data_dir: str, min_length: int = 10, batches: int = 4
) -> DataFrame:
    """Count the duplicate lines dropped from each document, with a digest of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, DOCUMENTS), min_length, batches
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
