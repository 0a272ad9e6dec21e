"""Tests for periodic run detection, checked against a brute-force reference implementation."""

import random
import re
from fractions import Fraction
from hashlib import sha256
from itertools import groupby

import pytest

from chipledger.llm.periodic_runs import (
    RunRule,
    find_periodic_runs,
    detect_periodic_runs,
    summarize_runs,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, generate_words
from tests.support import assert_same_rows, load_rows, plan_of, rows_of


def reference_periodic_runs(words, rule=RunRule()):
    """Return (start, length, period) for each maximal run, using its smallest period."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_equal, group in groupby(map(str.__eq__, words, words[period:])):
            overlap = len(list(group))
            if is_equal and overlap + period >= max(
                rule.min_length, rule.min_repeats * period
            ):
                periods.setdefault((start, overlap + period), period)
            start += overlap
    return sorted(
        ((*span, p) for span, p in periods.items()), key=lambda run: (run[0], run[2])
    )


def reference_run_summary(doc_id, text, rule=RunRule()):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = reference_periodic_runs(words, rule)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=[None] * 3
    )
    return {
        **{"doc_id": doc_id, "n_runs": len(runs), "start": start, "length": length},
        **{"period": period, "exponent_milli": period and 1000 * length // period},
        "runs_sha256": sha256(
            "".join("%d,%d,%d\n" % run for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": sha256(collapsed.encode()).hexdigest(),
    }


def generate_nested_repeats(rng):
    """Generate text from a small alphabet with nested, randomly truncated repeats."""
    words = rng.choices("ab", k=rng.randint(1, 5))
    while len(words) < rng.choice([30, 150, 400]):
        repeated = (words * 9)[: int(len(words) * rng.uniform(1.5, 6))]
        words = rng.choices("abc", k=rng.randrange(3)) + repeated
        words += rng.choices("abc", k=rng.randrange(3))
    return " ".join(words)


def generate_fibonacci_words(count):
    previous, words = "a", "ab"
    while len(words) < count:
        previous, words = words, words + previous
    return " ".join(words[:count])


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3), RunRule(10, 4), RunRule(50, 3)]
)
def test_runs_match_brute_force_reference(spark, rule):
    rng = random.Random(rule.min_length)
    texts = [
        *(generate_nested_repeats(rng) for _ in range(150)),
        generate_fibonacci_words(1500),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["a " * 23, "a " * 24, "a\n\tA  " * 12, "é\xa0é " * 30, *["x y " * 8] * 3]
    summary_df = summarize_runs(
        detect_periodic_runs(corpus(spark, texts).repartition(3), rule)
    )
    assert_same_rows(
        rows_of(summary_df),
        [reference_run_summary(*doc, rule) for doc in enumerate(texts)],
    )


def test_returns_runs_and_collapsed_text(spark):
    text = "so " + "on and " * 12 + "on. " + "stop " * 24
    assert rows_of(detect_periodic_runs(corpus(spark, [text]))) == [
        {
            "doc_id": 0,
            "runs": [
                dict(start=1, length=24, period=2),
                dict(start=26, length=24, period=1),
            ],
            "collapsed": "so on and on. stop",
        }
    ]


def test_summary_breaks_ties_by_earliest_run(spark):
    [row] = rows_of(
        summarize_runs(detect_periodic_runs(corpus(spark, ["a b " * 30 + "c " * 30])))
    )
    assert (row["n_runs"], row["start"], row["period"], row["exponent_milli"]) == (
        2,
        0,
        2,
        30_000,
    )


def test_long_runs_and_periods_are_not_truncated(spark):
    period = " ".join(generate_words(70_001, seed=1))
    texts = ["0 " * 500_000, f"{period} " * 3, f"{period} " * 2]
    results = collect_by_doc_id(detect_periodic_runs(corpus(spark, texts)))
    assert results[0]["runs"] == [dict(start=0, length=500_000, period=1)]
    assert results[1]["runs"] == [dict(start=0, length=210_003, period=70_001)]
    assert [results[n]["collapsed"] for n in range(3)] == [
        "0",
        period,
        f"{period} {period}",
    ]


def test_does_not_deduplicate_or_shuffle(spark):
    runs_df = detect_periodic_runs(corpus(spark, ["one"], (0, "one"), (None, "two")))
    assert [row["doc_id"] for row in rows_of(runs_df)] == [0, 0]
    assert "Exchange" not in plan_of(runs_df)
    assert rows_of(summarize_runs(detect_periodic_runs(corpus(spark, [])))) == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three repeats"):
        RunRule(min_repeats=2)


def test_job_matches_reference(spark, small_dir):
    expected = [
        reference_run_summary(doc["doc_id"], doc["text"])
        for doc in load_rows(small_dir, "documents")
    ]
    assert_same_rows(rows_of(find_periodic_runs(spark, small_dir)), expected)
