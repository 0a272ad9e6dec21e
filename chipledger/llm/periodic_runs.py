"""Detect and collapse periodic runs in a text: spans of words that repeat with a fixed period.

A span with period q is a match of the text against itself on the diagonal at *lag* q. Every run
overlaps its shifted copy by a guaranteed number of words, so it starts with a *seed*: an n-gram of
that length that recurs q words later. Pairs of occurrences are extended along their diagonal, and
the furthest position covered at each lag is tracked to skip seeds inside a known span.

Each occurrence is paired only with the next occurrence of its n-gram. This finds every run whose
period fits in the n-gram, since a primitive period cannot occur strictly inside its own square.
Longer periods guarantee longer overlaps, so each successive band of lags is seeded with n-grams of
twice the length. Running time is therefore near linear even for a single repeated word, and words
are compared exactly, without hashing.

Each text is processed in its input partition, so there is no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id
from chipledger.llm.words import Words, lengths_to_offsets, map_texts, split_words
from chipledger.sources.tables import read_table

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least `min_length` words and `min_repeats` repeats of its period."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_repeats < 3:
            raise ValueError("a run needs at least one word and three repeats")

    def shortest(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_length, self.min_repeats * period)

    @property
    def guaranteed_overlap(self) -> int:
        """The minimum number of words in any run after its first period."""
        return min(
            self.shortest(period) - period for period in range(1, self.min_length + 1)
        )


def detect_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return `doc_id`, the detected `runs` and the `collapsed` text for each row.

    Words are split on ASCII whitespace. A run has a `start` (0-based word index), a `length` and
    its smallest `period`, and is maximal: no adjacent word extends it. Runs may overlap and nest,
    and are sorted by start, then period. The collapsed text drops every word that falls in a run
    after that run's first period, and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Texts are never truncated.
    Duplicate rows produce duplicate results, and rows with a null id are dropped. Empty input
    returns an empty DataFrame.
    """
    result_col = map_texts(
        "text", lambda: partial(_find_and_collapse_runs, rule=rule), _RESULT_SCHEMA
    )
    return (
        select_docs_with_id(docs)
        .select("doc_id", result_col.alias("found"))
        .select("doc_id", "found.*")
    )


def _find_and_collapse_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    words = split_words(texts)
    starts, lengths, periods = (
        np.array(sorted(_iter_runs(words, rule)), np.int64).reshape(-1, 3).T
    )
    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    size = len(words.codes) + 1
    repeat_start_counts = np.bincount(starts + periods, minlength=size)
    keep_mask = (
        np.cumsum(repeat_start_counts - np.bincount(starts + lengths, minlength=size))[
            :-1
        ]
        == 0
    )
    retained_words = words.vocabulary.take(words.codes[keep_mask])
    words_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.bounds], retained_words
    )
    collapsed = pc.binary_join(words_by_text, pa.scalar(" ", retained_words.type))
    fields = [pa.ListArray.from_arrays(run_offsets, runs), collapsed]
    return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])


def _iter_runs(words: Words, rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of every run, indexing words across all texts.

    Seeds arrive from left to right and every span starts with one, so spans only need extending
    to the right. The lag is the smallest period, or the n-gram would have recurred sooner.
    """
    end_by_lag = {}
    for positions, lags in _iter_seeds(words, rule.guaranteed_overlap):
        text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
        for start, lag, text_end in zip(
            positions.tolist(), lags.tolist(), text_ends.tolist()
        ):
            if start >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = _first_mismatch(words.codes[:text_end], start, lag)
                if (length := end_by_lag[lag] + lag - start) >= rule.shortest(lag):
                    yield start, length, lag


def _iter_seeds(words: Words, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band of lags, yield the sorted seed positions and the lag to each next occurrence.

    An n-gram is keyed by the ids of two shorter n-grams that cover it (prefix doubling). Only
    n-grams that recur within their own text get an id, so in ordinary prose nearly all positions
    are pruned in the first few iterations.
    """
    n_words = len(words.codes)
    word_counts = np.diff(words.bounds)
    positions = np.arange(n_words)
    ngram_size = 1
    prev_max_lag = 0
    ngram_keys = (
        np.repeat(np.arange(len(word_counts)), word_counts) * n_words + words.codes
    )
    while len(positions):
        order = np.argsort(ngram_keys, kind="stable")
        positions = positions[order]
        is_repeat = np.diff(ngram_keys[order]) == 0
        earlier = positions[:-1][is_repeat]
        later = positions[1:][is_repeat]
        if ngram_size >= overlap:
            lags = np.zeros(n_words, np.int64)
            lags[earlier] = later - earlier
            seed_positions = np.flatnonzero(
                (lags > prev_max_lag) & (lags <= ngram_size)
            )
            yield seed_positions, lags[seed_positions]
            prev_max_lag = ngram_size

        ngram_ids = np.full(n_words, -1)
        ngram_ids[earlier] = ngram_ids[later] = np.cumsum(~is_repeat)[is_repeat]
        step = (
            min(ngram_size, overlap - ngram_size)
            if ngram_size < overlap
            else ngram_size
        )
        positions = np.flatnonzero((ngram_ids[:-step] >= 0) & (ngram_ids[step:] >= 0))
        ngram_keys = ngram_ids[positions] * n_words + ngram_ids[positions + step]
        ngram_size = ngram_size + step


def _first_mismatch(codes: np.ndarray, start: int, lag: int) -> int:
    """Return the first position at or after `start` whose word doesn't recur `lag` words later."""
    limit, chunk_size = len(codes) - lag, 64
    while start < limit:
        stop = min(start + chunk_size, limit)
        mismatches = codes[start:stop] != codes[start + lag : stop + lag]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start, chunk_size = stop, 2 * chunk_size
    return limit


def summarize_runs(detected_runs: DataFrame) -> DataFrame:
    """Return `n_runs`, the most repeated run and digests for each row of `detect_periodic_runs`.

    Ties go to the first run listed, and the run's columns are null if there are no runs.
    `exponent_milli` is the run's repeat count in thousandths, rounded down.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[field] for field in _RUN_FIELDS)), F.lit("\n")
        )

    return detected_runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_periodic_runs(
    spark: SparkSession, data_dir: str, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Count the periodic runs in each document and report the one with the most repeats."""
    rule = RunRule(min_length, min_repeats)
    return summarize_runs(
        detect_periodic_runs(read_table(spark, data_dir, DOCUMENTS), rule)
    )
