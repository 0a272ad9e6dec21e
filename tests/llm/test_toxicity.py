"""Test lexicon automata against edit distance, and toxicity scores on synthetic and held-out data."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.llm.lexicon import Lexicon, allowed_edits
from chipledger.llm.term_mining import mine_terms
from chipledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    toxicity_scores,
)
from chipledger.llm.training import SampleBounds, is_held_out, training_sample
from chipledger.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe, load_rows, rows_of

WORD_STRATEGY = st.text("abé", min_size=1, max_size=11)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id long, toxic int", list(rows))
    )


def reference_edit_distance(term, word):
    """Return the Levenshtein distance to `word`, or to its closest prefix if `term` is a stem."""
    row = list(range(len(word) + 1))
    for term_char in term.rstrip("*"):
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return min(row) if term.endswith("*") else row[-1]


@pytest.fixture(scope="module")
def given_terms(spark):
    return fit_toxicity_model(
        corpus(spark, []), make_labels_df(spark, []), ["Nitwit", "blockhead*"]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORD_STRATEGY | WORD_STRATEGY.map("{}*".format), unique=True),
    st.lists(WORD_STRATEGY),
)
def test_lexicon_matches_terms_within_allowed_edit_distance(terms, words):
    assert sorted(Lexicon(terms).matches(words)) == [
        (word_idx, term_idx, reference_edit_distance(term, word))
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if reference_edit_distance(term, word) <= allowed_edits(term)
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark, given_terms):
    abusive_texts = [
        "You nitwit!",
        "What a n1twit.",
        "you n!twit",
        "Utter BLOKHEADS, all",
        "go,nitwitt,go",
    ]
    benign_texts = [
        'The review said "this nitwit cannot write" and was taken down.',
        "She called him a ‘blockhead’, which he didn't like.",
        "The word nitwit is a century old.",
        "Knitwear and a block of flats.",
        f'The post ran "{generate_prose(40, seed=1)} you nitwit {generate_prose(40, seed=2)}" until noon.',
    ]
    scores = collect_by_doc_id(
        toxicity_scores(corpus(spark, abusive_texts + benign_texts), given_terms)
    )
    assert [row["score"] >= 0.5 for row in scores.values()] == [True] * 5 + [False] * 5
    assert scores[1]["abusive_words"] == ["n1twit"]


def reference_score(text, model):
    """Score a text by comparing every word with every term while tracking open quotations."""
    tokens = text.split()
    is_quoted = False
    matches = []
    words = [token.strip('"') for token in tokens]
    for pos, (token, word) in enumerate(zip(tokens, words)):
        is_quoted |= token.startswith('"')
        candidates = [
            (reference_edit_distance(term, word), n)
            for n, term in enumerate(model.lexicon.terms)
        ]
        if candidates := [(edits, n) for edits, n in candidates if edits <= 1]:
            cues = {"said": 0.5, "not": 0.7, "you": 1 if is_quoted else 1.5}
            multiplier = math.prod(
                cues[cue] for cue in cues if cue in words[max(pos - 3, 0) : pos]
            )
            matches.append(
                (
                    model.weights[min(candidates)[::-1]],
                    multiplier * (0.2 if is_quoted else 1),
                )
            )
        is_quoted &= not token.endswith('"')
    total_weight = sum(weight * multiplier for weight, multiplier in matches)
    evidence = -sum(
        math.log(1 - weight * min(multiplier, 1)) for weight, multiplier in matches
    )
    features = [
        1,
        *map(
            math.log1p, (total_weight, 100 * total_weight / (len(words) + 50), evidence)
        ),
    ]
    return 1 / (1 + math.exp(-np.dot(model.curve, features)))


def test_scores_match_reference(spark):
    rng = random.Random(1)
    # "grobnak" is one edit from both terms.
    words = ["grobnik", "grobnak", "grobnuks", "said", "not", "you", *["filler"] * 12]

    def generate_passage():
        sampled_words = rng.choices(words, k=rng.choice([1, 3, 40]))
        return rng.choice(["{}", '"{}"']).format(" ".join(sampled_words))

    texts = [" ".join(generate_passage() for _ in range(n % 4)) for n in range(200)]
    weights = np.array([[0.3, 0.2, 0], [0.1, 0.05, 0]])
    model = ToxicityModel(Lexicon(["grobnuk", "grobnik"]), weights)
    for doc_id, row in collect_by_doc_id(
        toxicity_scores(corpus(spark, texts), model)
    ).items():
        assert row["score"] == pytest.approx(reference_score(texts[doc_id], model))


def test_rejects_multi_word_terms(spark):
    with pytest.raises(ValueError, match="single word"):
        fit_toxicity_model(
            corpus(spark, []), make_labels_df(spark, []), ["utter nitwit"]
        )


def test_mines_enough_terms_to_cover_toxic_labels(spark):
    letters = "αβγδεζηθικλμνξοπρτυφ"
    insults = [first + second for first in letters for second in letters]
    texts = [
        *insults * 4,
        *["kind words"] * 4000,
        *["kind" * 9] * 4,
        *["kind" * 6] * 400,
    ]
    labels_df = make_labels_df(
        spark, ((n, int(len(text) in (2, 36))) for n, text in enumerate(texts))
    )
    sample_df = (
        corpus(spark, texts)
        .select("doc_id", "text")
        .join(labels_df["doc_id", "toxic"], "doc_id")
    )
    terms = mine_terms(sample_df.withColumnRenamed("toxic", "label"))
    assert sorted(terms) == sorted([*insults, "kind" * 7 + "*"])


def test_edge_case_rows_are_scored_on_full_text(spark, given_terms):
    benign_docs = [(3, "x"), (None, "no id")]
    toxic_suffix_doc = (
        9,
        generate_prose(30_000, seed=1) + " you nitwit, you blockhead",
    )
    filtered_df = drop_toxic(
        corpus(spark, EDGE_CASE_TEXTS, *benign_docs, toxic_suffix_doc), given_terms
    )
    assert_same_rows(
        rows_of(filtered_df), rows_of(corpus(spark, EDGE_CASE_TEXTS, *benign_docs))
    )
    assert rows_of(toxicity_scores(corpus(spark, []), given_terms)) == []


def test_training_ignores_held_out_labels(spark):
    rng, ids = random.Random(1), range(300)
    insults = ["grobnik", "snarfle", *(f"vexul{suffix}" for suffix in "aeiouy")]
    texts = [
        " ".join([generate_prose(80, n), *rng.sample(insults, 3 * (n % 4 == 0))])
        for n in ids
    ]
    docs_df = corpus(spark, [*texts, None])
    labels_df = make_labels_df(
        spark, [*((n, int(n % 4 == 0)) for n in ids), (300, None), (None, 1)]
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    model = fit_toxicity_model(docs_df, labels_df.withColumn("toxic", flipped_label))
    assert set(model.lexicon.terms) == {"grobnik", "snarfle", "vexul*"}

    unseen_doc = (400, generate_prose(60, seed=400) + " grobnick snarf1e vexulish")
    scores = collect_by_doc_id(toxicity_scores(corpus(spark, texts, unseen_doc), model))
    assert all(
        (row["score"] >= 0.5) == (doc_id % 4 == 0) for doc_id, row in scores.items()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_give_constant_score(spark, label):
    docs_df = corpus(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, ((n, label) for n in range(6)))
    )
    assert len({row["score"] for row in rows_of(toxicity_scores(docs_df, model))}) == 1


@pytest.mark.parametrize(
    "bounds, size", [(SampleBounds(7, 1000), 7), (SampleBounds(50, 35), 3)]
)
def test_training_sample_respects_bounds(spark, bounds, size):
    docs_df = corpus(spark, ["ten bytes."] * 100)
    labels_df = make_labels_df(spark, enumerate([1] * 100))
    assert training_sample(docs_df, labels_df, "toxic", bounds, stage).count() == size


def test_job_predicts_held_out_labels(spark, medium_dir):
    scores = collect_by_doc_id(score_toxicity(spark, medium_dir))
    assert len(scores) == len(load_rows(medium_dir, "documents"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in load_rows(medium_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    n_errors = sum(
        scores[row["doc_id"]]["predicted"] != row["toxic"] for row in held_out
    )
    assert n_errors <= 0.25 * sum(row["toxic"] for row in held_out)
