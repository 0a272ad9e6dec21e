"""Score document quality from passage features, using only document-level labels.

Training reads a bounded sample. Scoring reads each full text once and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chipledger.llm.attention import AttentionModel
from chipledger.llm.corpus import DOCUMENTS, LABELS
from chipledger.llm.passages import NUM_FEATURES, Bags, extract_passage_features
from chipledger.llm.training import SampleBounds, with_predictions, training_sample
from chipledger.llm.words import lengths_to_offsets, map_texts
from chipledger.sources.scratch import workspace
from chipledger.sources.tables import read_tables

# Set low to favour recall: dropping a good document is worse than keeping a poor one.
THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> AttentionModel:
    """Fit a model to `labels.quality` on a sample limited by `bounds`, excluding held-out rows.

    If there are no usable labels, the model scores every text 0.5.
    """
    features = map_texts("text", lambda: _extract_flat_features, "array<float>")
    with workspace(docs.sparkSession) as materialize:
        sample = training_sample(docs, labels, "quality", bounds, materialize)
        train_table = sample.select(
            "doc_id", "label", features.alias("features")
        ).toArrow()
    train_table = train_table.sort_by("doc_id")
    flat_features = train_table["features"].combine_chunks()
    offsets = lengths_to_offsets(
        flat_features.value_lengths().to_numpy() // NUM_FEATURES
    )
    bags = Bags(flat_features.flatten().to_numpy().reshape(-1, NUM_FEATURES), offsets)
    return AttentionModel.fit(bags, train_table["label"].to_numpy())


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return pa.ListArray.from_arrays(
        (offsets * NUM_FEATURES).astype(np.int32), features.ravel()
    )


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_passages` and `key_passage` for each row.

    `key_passage` is the 0-based index of the passage with the highest attention weight. Ties go to
    the first passage.

    A null or empty text counts as one empty passage. Each row is scored independently on its full
    text, so duplicate rows and rows with a null id are kept. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        output = model.apply(bags)
        key_passages = [
            weights.argmax()
            for weights in np.split(output.attention, bags.bounds[1:-1])
        ]
        return pa.StructArray.from_arrays(
            [output.scores, np.diff(bags.bounds), key_passages],
            ["score", "n_passages", "key_passage"],
        )

    result_col = map_texts(
        "text",
        lambda: score_batch,
        "score double, n_passages bigint, key_passage bigint",
    )
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and score every document."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    return with_predictions(
        quality_scores(docs, fit_quality_model(docs, labels)), THRESHOLD
    )
