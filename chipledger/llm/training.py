"""Shared classifier utilities: the holdout split, bounded training samples and predictions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.corpus import select_docs_with_id
from chipledger.sources.scratch import Stage


@dataclass(frozen=True)
class SampleBounds:
    """Limits on a training sample's `documents` and total `text_bytes`. Texts aren't truncated."""

    documents: int = 20_000
    text_bytes: int = 32 << 20


def is_held_out() -> Column:
    """Return true for the 20% of `doc_id` values whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds,
    stage: Stage,
) -> DataFrame:
    """Sample `doc_id`, `text` and a binary `label` from the documents that are not held out.

    Documents are selected in order of their id hash until a limit in `bounds` is reached. Null
    labels are ignored. If a document has multiple labels, the maximum is used.
    """
    texts = select_docs_with_id(docs)
    sampled_labels = (
        labels.where(~is_held_out() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(bounds.documents)
    )
    sample = stage(
        texts.where(F.octet_length("text") <= bounds.text_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )
    sizes = (
        sample.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["bytes"].to_numpy()), bounds.text_bytes, "right"
    )
    if cutoff < len(sizes):
        sample = sample.where(F.col("draw") < sizes["draw"][cutoff].as_py())
    return sample.drop("draw")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    """Add `held_out` and binary `predicted` columns to a DataFrame with `doc_id` and `score`."""
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )
