"""Tests for line deduplication, checked against a single-pass, dict-based reference."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from chipledger.llm.line_index import LineIndex
from chipledger.llm.repeated_lines import (
    dedup_lines,
    dedup_next_batch,
    find_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    generate_prose,
)
from tests.support import assert_same_rows, plan_of, rows_of

pytestmark = pytest.mark.usefixtures("without_python")


def reference_line_dedup(docs, min_length=10):
    """Process documents in the given order, dropping lines seen in an earlier document."""
    first_doc_by_line = {}
    rows = []
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = line.strip(" \t\n\v\f\r").translate(lowercase_table)
            if (
                len(key) < min_length
                or first_doc_by_line.setdefault(key, doc_id) == doc_id
            ):
                retained_lines.append(line)
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        rows.append({"doc_id": doc_id, "text": "\n".join(retained_lines), **counts})
    return rows


def generate_texts(count, seed):
    rng = random.Random(seed)
    lines = [generate_prose(3, n) for n in range(2 * count)]
    lines += [
        "",
        "nine char",
        "ten chars.",
        "ÉÉÉÉÉ line",
        "ééééé LINE",
        "🙂" * 9,
        "🙂" * 10,
    ] * 9
    formatters = [str, str.upper, " \t{}\r".format, "\v{}\f".format, "\xa0{}".format]
    return [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(lines, k=1 + n % 7)
        )
        + "\nall rights reserved" * (n % 3 == 0)
        for n in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_duplicate_lines_are_kept_in_lowest_doc_id(spark, as_on_a_cluster, batches):
    long_text = "\n".join(f"numbered line {n}" for n in range(30_000))
    texts = [
        *generate_texts(150, seed=1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text}\none more line",
    ]
    extra_docs = [(-(2**63), texts[5]), (2**63 - 1, texts[6]), (7, texts[7])]
    deduped_df = dedup_lines(
        corpus(spark, texts, *extra_docs, (None, texts[8])), batches=batches
    )
    sorted_docs = sorted([*enumerate(texts), *extra_docs], key=lambda doc: doc[0])
    assert_same_rows(rows_of(deduped_df), reference_line_dedup(sorted_docs))


def test_first_document_keeps_all_occurrences_of_a_line(spark):
    results = collect_by_doc_id(
        dedup_lines(corpus(spark, ["a long line\nA LONG LINE"] * 2), batches=1)
    )
    assert (results[0]["n_dropped"], results[1]["n_dropped"], results[1]["text"]) == (
        0,
        2,
        "",
    )


def test_batches_are_compacted_and_idempotent(spark, tmp_path, stopped_before):
    index_dir = str(tmp_path / "index")
    docs = list(enumerate(generate_texts(50, seed=2)))
    batches = [docs[start : start + 10] for start in (40, 0, 30, 10, 20)]
    expected = reference_line_dedup([doc for batch in batches for doc in batch])
    LineIndex.open(spark, index_dir, buckets=2)

    def run_batch(batch_id):
        return rows_of(
            dedup_next_batch(corpus(spark, [], *batches[batch_id]), batch_id, index_dir)
        )

    with stopped_before("batch 0"):
        run_batch(0)
    assert_same_rows(
        [row for batch_id in range(5) for row in run_batch(batch_id)], expected
    )
    assert_same_rows(run_batch(1), expected[10:20])

    index = LineIndex.open(spark, index_dir)
    assert index.levels == [1, 0, 1]
    stored_hashes = [
        row["line_hash"]
        for run in index.runs(0) + index.runs(2)
        for row in rows_of(run)
    ]
    assert len(stored_hashes) == len(set(stored_hashes))


def test_anti_join_does_not_shuffle_or_sort_index_runs(spark):
    index = LineIndex.open(spark)
    lines_df = spark.range(90).selectExpr(
        "unhex(md5(string(id))) AS line_hash", "id AS doc_id"
    )
    for batch_id in range(2):
        index, _ = index.add(batch_id, lines_df.where(lines_df.doc_id % 3 == batch_id))
    plan = plan_of(index.unseen(lines_df))
    assert len(re.findall("SortMergeJoin .*LeftAnti", plan)) == 2
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert index.unseen(lines_df).count() == 30


def test_empty_input_returns_no_rows(spark):
    assert rows_of(dedup_lines(corpus(spark, []))) == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(spark, find_repeated_lines, medium_dir)
