"""Score text toxicity by fuzzy matching against a lexicon of abusive terms.

The lexicon is learned from labelled documents, and its terms are matched with Levenshtein
automata. Each mention is weighted by how often its term, at that edit distance, was abusive in the
labelled data, and by its context, so that quotations are downweighted. Logistic regression maps
the weighted mentions to a score.

Training uses a bounded sample. Scoring makes one pass over each full text and needs no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chipledger.llm.corpus import DOCUMENTS, LABELS
from chipledger.llm.lexicon import MAX_EDITS, STEM_WILDCARD, Lexicon
from chipledger.llm.mentions import WORD, Mention, MentionFinder
from chipledger.llm.term_mining import mine_terms
from chipledger.llm.training import (
    SampleBounds,
    with_predictions,
    sigmoid,
    training_sample,
)
from chipledger.llm.words import map_texts
from chipledger.sources.scratch import workspace
from chipledger.sources.tables import read_tables

THRESHOLD = 0.5
# Per-edit decay applied to a term's weight for misspellings not seen in training.
_EDIT_DECAY = 0.9
# Coefficients for `_features`, used when there are no labels and as the regularization target.
_PRIOR_COEFFICIENTS = (-3.0, 3.0, 1.0, 0.5)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A lexicon, abuse probabilities per term and edit distance, and logistic coefficients."""

    lexicon: Lexicon
    weights: np.ndarray
    curve: Sequence[float] = _PRIOR_COEFFICIENTS

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the text's `score` (0 to 1) and distinct `abusive_words`.

        Null or empty text gets the same score as any text with no mentions.
        """

        def score_mentions(
            n_words: int, mentions: list[Mention]
        ) -> tuple[float, list[str]]:
            abusive = {
                m.word
                for m in mentions
                if self.weights[m.term, m.edits] * m.force >= 0.5
            }
            return sigmoid(
                np.dot(self.curve, self._features(n_words, mentions))
            ), sorted(abusive)

        schema = "score double, abusive_words array<string>"
        return _per_text(text, self.lexicon, score_mentions, schema)

    def calibrated(self, sample: DataFrame) -> "ToxicityModel":
        """Return a copy with coefficients fitted to a bounded (`doc_id`, `text`, `label`) sample."""

        def extract_features(words: int, mentions: list[Mention]) -> tuple[list[float]]:
            return (self._features(words, mentions),)

        features = _per_text(
            "text", self.lexicon, extract_features, "features array<double>"
        )["features"]
        labelled = sample.select("doc_id", "label", features.alias("features"))
        rows = labelled.toArrow().sort_by("doc_id")
        inputs = np.array(rows["features"].to_pylist()).reshape(-1, len(self.curve))
        return replace(
            self, curve=_fit_logistic_regression(inputs, rows["label"].to_numpy())
        )

    def _features(self, words: int, mentions: list[Mention]) -> list[float]:
        """Return an intercept term and the log-scaled count, density and confidence of mentions."""
        mention_weights = [(self.weights[m.term, m.edits], m.force) for m in mentions]
        weighted_count = sum(
            weight * context_weight for weight, context_weight in mention_weights
        )
        confidence = sum(
            -math.log1p(-weight * min(context_weight, 1))
            for weight, context_weight in mention_weights
        )
        # Smooth the word count so that short texts don't get an inflated density.
        return [
            1.0,
            *map(
                math.log1p,
                (weighted_count, 100 * weighted_count / (words + 50), confidence),
            ),
        ]


def _per_text(
    text: Column | str,
    lexicon: Lexicon,
    summarize: Callable[[int, list[Mention]], tuple],
    schema: str,
) -> Column:
    """Apply `summarize` to each text's word count and mentions, returning a struct of `schema`."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def make_batch_mapper() -> Callable[[pa.Array], pa.Array]:
        finder = MentionFinder(lexicon)
        return lambda texts: pa.array(
            [summarize(*result) for result in finder.find(texts)], arrow_type
        )

    return map_texts(text, make_batch_mapper, schema)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Train on `labels.toxic`, using a sample limited by `bounds` that excludes held-out rows.

    The lexicon combines the seed `terms` (single words or stems ending in `*`) with the terms mined
    from the sample. Unless the sample contains both classes, only the seed terms are used.
    """
    seed_terms = [term.lower() for term in terms]
    if phrases := [
        term
        for term in seed_terms
        if not WORD.fullmatch(term.removesuffix(STEM_WILDCARD))
    ]:
        raise ValueError(f"a term must be a single word or stem: {phrases}")
    with workspace(docs.sparkSession) as stage:
        sample = training_sample(docs, labels, "toxic", bounds, stage)
        lexicon = Lexicon(list(dict.fromkeys([*seed_terms, *mine_terms(sample)])))
        priors = np.array(
            [0.95 if term in seed_terms else 0.0 for term in lexicon.terms]
        )
        return ToxicityModel(
            lexicon, _term_weights(sample, lexicon, priors)
        ).calibrated(sample)


def _term_weights(
    sample: DataFrame, lexicon: Lexicon, priors: np.ndarray
) -> np.ndarray:
    """Estimate the fraction of mentions above the non-toxic baseline per term and edit distance."""

    def summarize_mentions(
        words: int, mentions: list[Mention]
    ) -> tuple[int, list[int]]:
        # Deduplicate words within a text so that one repetitive text can't dominate a weight.
        distinct_mentions = {
            (m.word, m.term * (MAX_EDITS + 1) + m.edits) for m in mentions
        }
        return words, [cell for _, cell in distinct_mentions]

    summary = _per_text(
        "text", lexicon, summarize_mentions, "words bigint, cells array<int>"
    )
    rows = (
        sample.select("label", summary.alias("tally"))
        .select("label", "tally.*")
        .toArrow()
    )
    shape = (len(lexicon.terms), MAX_EDITS + 1)

    def count_for_label(label: int) -> tuple[int, np.ndarray]:
        label_rows = rows.filter(rows["label"].to_numpy() == label)
        cells = label_rows["cells"].combine_chunks().flatten().to_numpy()
        mention_counts = np.bincount(cells, minlength=math.prod(shape)).reshape(shape)
        return label_rows["words"].to_numpy().sum() + 1, mention_counts

    (clean_words, clean_counts), (toxic_words, toxic_counts) = count_for_label(
        0
    ), count_for_label(1)
    excess = np.maximum(toxic_counts - clean_counts * toxic_words / clean_words, 0)
    smoothed_counts = toxic_counts + clean_counts + 2
    exact_weights = (excess[:, 0] + 2 * priors) / smoothed_counts[:, 0]
    expected_weights = np.outer(exact_weights, _EDIT_DECAY ** np.arange(MAX_EDITS + 1))
    expected_weights[:, 0] = priors
    return (excess + 2 * expected_weights) / smoothed_counts


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, reg_param: float = 0.3
) -> np.ndarray:
    """Minimize log loss with damped Newton steps, L2-regularized towards the prior coefficients."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        scores = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (scores - labels) + reg_param * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + reg_param * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.where(model.assess("text")["score"] < threshold)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `abusive_words` for each row.

    Each row is scored independently on its full text, so duplicates and rows with a null id are
    preserved. A word at the same edit distance from several terms matches the first. Empty input
    returns an empty DataFrame.
    """
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and score every document."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    return with_predictions(
        toxicity_scores(docs, fit_toxicity_model(docs, labels)), THRESHOLD
    )
