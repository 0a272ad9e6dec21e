"""Learn a lexicon of the words and stems that best predict a document label."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.lexicon import MAX_LETTERS, STEM_WILDCARD
from chipledger.llm.mentions import WORD
from chipledger.llm.words import sanitize_utf8
from chipledger.operators.tasks import make_portable

_STEM_LETTERS = range(3, 9)
# A term is frequent in a text if it repeats and makes up at least this fraction of the words.
_FREQUENT_TERM_SHARE = 0.005
_MIN_GAIN = 3.0


def mine_terms(sample: DataFrame) -> list[str]:
    """Select terms that meet the minimum gain in a bounded sample of (`doc_id`, `text`, `label`).

    A term's gain is the log-likelihood improvement from predicting the label of the documents in
    which it occurs, or in which it is frequent. Terms are selected greedily, and each selection
    downweights the documents it covers, so the remaining words of a heavily duplicated document
    are skipped.
    """
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    candidates = _find_candidate_terms(sample, base_rate)
    terms = candidates["term"].to_pylist()
    gains = candidates["gain"].to_numpy()
    precisions = candidates["precision"].to_numpy()
    covered_docs = candidates["explained"].combine_chunks()
    doc_counts = covered_docs.value_lengths().to_numpy()
    term_indices = np.repeat(np.arange(len(terms)), doc_counts)
    doc_ids, doc_indices = np.unique(
        covered_docs.flatten().to_numpy(), return_inverse=True
    )

    selected_terms = []
    gain_per_document = gains / doc_counts
    doc_weights = np.ones(len(doc_ids))
    while terms:
        marginal_gains = gain_per_document * np.bincount(
            term_indices, doc_weights[doc_indices]
        )
        if marginal_gains[best := marginal_gains.argmax()] < _MIN_GAIN:
            break
        selected_terms.append(terms[best])
        doc_weights[doc_indices[term_indices == best]] *= 1 - precisions[best] / 3
        gain_per_document[[_terms_overlap(term, terms[best]) for term in terms]] = 0
    return selected_terms


def _terms_overlap(left: str, right: str) -> bool:
    return left == right or any(
        stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])
        for stem, term in ((left, right), (right, left))
    )


def _find_candidate_terms(sample: DataFrame, base_rate: float) -> pa.Table:
    """Return terms with enough `gain`, their `precision` and positive doc ids (`explained`)."""
    positives = F.sum("label")
    negatives = F.sum(1 - F.col("label"))
    precision = F.avg("label")
    gain = positives * F.log(precision / base_rate) + F.zeroifnull(
        negatives * F.log((1 - precision) / (1 - base_rate))
    )
    # Break ties by preferring the most specific term.
    sort_keys = [
        F.desc("gain"),
        F.endswith("term", F.lit(STEM_WILDCARD)),
        -F.length("term"),
        "term",
        "leans",
    ]
    candidates = (
        _extract_term_usage(sample)
        .groupBy("term", "leans")
        .agg(
            gain.alias("gain"),
            precision.alias("precision"),
            positives.alias("positives"),
        )
        .where((F.col("precision") > base_rate) & (F.col("positives") > 1))
        .where(F.col("gain") >= _MIN_GAIN)
    )
    return (
        _extract_term_usage(sample.where("label = 1"))
        .join(candidates, ["term", "leans"])
        .groupBy(*candidates.columns)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("explained"))
        .orderBy(*sort_keys)
        .toArrow()
    )


def _extract_term_usage(sample: DataFrame) -> DataFrame:
    """Return a row per document and `term`, plus one with `leans` set if the term is frequent."""
    texts = sample.select("doc_id", "label", sanitize_utf8("text").alias("text"))
    schema = "doc_id bigint, label int, term string, leans boolean"
    return texts.mapInArrow(make_portable(_iter_term_usage), schema)


def _iter_term_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, label, text in zip(*batch.columns):
            words = WORD.findall(text.as_py().lower())
            counts = Counter(
                w if len(w) <= MAX_LETTERS else w[:MAX_LETTERS] + STEM_WILDCARD
                for w in words
            )
            for length in _STEM_LETTERS:
                counts.update(
                    word[:length] + STEM_WILDCARD
                    for word in words
                    if len(word) >= length
                )
            min_count = max(2, _FREQUENT_TERM_SHARE * len(words))
            terms = [
                *counts,
                *(term for term, count in counts.items() if count >= min_count),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(doc_id, len(terms)),
                    "label": pa.repeat(label, len(terms)),
                    "term": pa.array(terms, pa.string()),
                    "leans": np.arange(len(terms)) >= len(counts),
                }
            )
