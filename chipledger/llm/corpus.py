"""Corpus table schemas and helpers shared by all operators."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from chipledger.operators.screening import possibly_among, surely_not_among
from chipledger.sources.scratch import stage
from chipledger.sources.tables import Table, columns

_ID = LongType()
_TEXT = StringType()
_LABEL = IntegerType()

DOCUMENTS = Table(
    "documents",
    columns(doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=LongType()),
)
LABELS = Table("labels", columns(doc_id=_ID, quality=_LABEL, toxic=_LABEL))
BENCHMARK = Table("benchmark", columns(item_id=_ID, text=_TEXT))
CONVERSATIONS = Table(
    "conversations", columns(conv_id=_ID, turn=LongType(), role=_TEXT, text=_TEXT)
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id, treating null text as empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def only(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `doc_id` in `selected_ids`.

    Unselected and duplicate ids are found using only the id column. Only rows that might have one
    of those ids are shuffled; all others pass straight from the scan to the output.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    selected_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    affected_ids = stage(
        valid_docs.selectExpr("doc_id", "false AS is_choice")
        .union(selected_ids.select(selected_id, F.lit(True)))
        .groupBy("doc_id")
        .agg(
            F.max("is_choice").alias("is_chosen"),
            F.expr("count_if(NOT is_choice) AS copies"),
        )
        .where("copies > int(is_chosen)")
    )
    keep_flags = affected_ids.selectExpr("doc_id", "is_chosen AS stays")
    # Avoid an anti join: Spark would run it before the Bloom filter and shuffle every document.
    deduplicated = (
        possibly_among(valid_docs, affected_ids, "doc_id")
        .join(keep_flags, "doc_id", "left")
        .where(F.coalesce(keep_flags["stays"], F.lit(True)))
        .drop(keep_flags["stays"])
        .dropDuplicates(["doc_id"])
    )
    return (
        surely_not_among(valid_docs, affected_ids, "doc_id")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to find {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
