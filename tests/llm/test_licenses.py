"""Test license detection against a naive name search and on modified license notices."""

import random
import re

import pytest

from chipledger.llm.license_templates import NOTICES, Template
from chipledger.llm.licenses import find_license_spans, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, generate_prose
from tests.support import assert_same_rows, load_rows, rows_of

pytestmark = pytest.mark.usefixtures("without_python")

LICENSE_NAMES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}


def reference_license_search(doc_id, text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_finds_license_names_at_every_position(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    fragments = (
        "MIT mit MİT License license_ licenses Apache- general PUBLIC, é".split()
    )
    texts = [" ".join(rng.choices(fragments, k=size)) for size in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license " * 3000,
        generate_prose(30_000, seed=1) + " general public license",
    ]
    texts += [row["text"] for row in load_rows(medium_dir, "documents")]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    actual = rows_of(scan_licenses(spark, str(tmp_path)))
    for row in actual:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) <= {"", *labels.split(",")}
        assert (0 < score <= 1) if labels else score == 0
    assert_same_rows(
        actual, [reference_license_search(*row) for row in enumerate(texts)]
    )


def test_finds_full_span_of_every_notice(spark):
    texts = [
        f"{generate_prose(50, seed=1)} {notice.wording} {generate_prose(9, seed=2)}"
        for notice in NOTICES
    ]
    for doc_id, row in collect_by_doc_id(
        find_license_spans(corpus(spark, texts), NOTICES)
    ).items():
        [span] = row["spans"]
        assert (span["label"], span["first_word"]) == (NOTICES[doc_id].label, 50)
        assert (span["last_word"], span["similarity"]) == (row["n_words"] - 10, 1)


def test_tolerates_small_edits_but_rejects_fragments_and_reordering(spark):
    words = [f"w{n}" for n in range(40)]
    variants = {
        "replaced": ([*words[:20], "x", *words[21:]], [39 / 40]),
        "inserted": (
            [*words[:10], "x", "y", *words[10:30], "z", *words[30:]],
            [40 / 43],
        ),
        "dropped": (words[:15] + words[18:], [37 / 40]),
        "twice": (words + words, [1, 1]),
        "half": (words[:20], []),
        "swapped": (words[20:] + words[:20], []),
        "torn": (words[:20] + ["x"] * 30 + words[20:], []),
        "stammered": (words[:5] * 20, []),
    }
    docs_df = corpus(spark, [" ".join(text) for text, _ in variants.values()])
    rows_by_id = collect_by_doc_id(
        find_license_spans(docs_df, [Template("own", " ".join(words), 0.7)])
    )
    for doc_id, (name, (_, similarities)) in enumerate(variants.items()):
        assert [
            span["similarity"] for span in rows_by_id[doc_id]["spans"]
        ] == similarities, name


def test_finds_verbatim_notice_regardless_of_surrounding_text(spark):
    rng, texts, expected = random.Random(1), [], []

    def sample_fragments(words):
        starts = rng.choices([0, 0, 1, 7, len(words) - 5], k=rng.choice([0, 2, 6, 300]))
        return [
            word
            for start in starts
            for word in words[start : start + rng.randint(4, 7)]
        ]

    for notice in NOTICES * 8:
        words = re.findall("[0-9a-z]+", notice.wording.lower())
        prefix = sample_fragments(words)
        texts.append(" ".join(prefix + words + sample_fragments(words)))
        expected.append(
            (len(prefix), len(prefix) + len(words) - 1, notice.label, False, 1)
        )
    for doc_id, row in collect_by_doc_id(
        find_license_spans(corpus(spark, texts), NOTICES)
    ).items():
        assert expected[doc_id] in [tuple(span.values()) for span in row["spans"]]


def best_local_alignment(words, template):
    """Return the highest similarity of any chain of shared 4-grams, checking every predecessor."""
    chains = {}
    for doc_pos in range(len(words) - 3):
        for template_pos in range(len(template) - 3):
            if (
                words[doc_pos : doc_pos + 4]
                == template[template_pos : template_pos + 4]
            ):
                extended_chains = [
                    (aligned + min(4, doc_pos - i, template_pos - j), start)
                    for (i, j), (aligned, start) in chains.items()
                    if i < doc_pos
                    and j < template_pos
                    and abs(doc_pos - i - template_pos + j) <= 8
                ]
                chains[doc_pos, template_pos] = max([(4, doc_pos), *extended_chains])
    scores = (
        n / max(len(template), doc_pos + 4 - start)
        for (doc_pos, _), (n, start) in chains.items()
    )
    return max((score for score in scores if score >= 0.5), default=0)


def test_spans_match_best_local_alignment(spark):
    rng = random.Random(1)
    template = [f"w{n % 31}" for n in range(40)]

    def generate_variant():
        words = template * 2
        for _ in range(rng.randrange(25)):
            pos = rng.randrange(len(words))
            source_pos = rng.randrange(40)
            words[pos : pos + rng.randrange(4)] = template[
                source_pos : source_pos + rng.randrange(7)
            ]
        return words

    texts = [generate_variant() for _ in range(150)]
    docs_df = corpus(spark, [" ".join(words) for words in texts])
    for doc_id, row in collect_by_doc_id(
        find_license_spans(docs_df, [Template("x", " ".join(template), 0.5)])
    ).items():
        max_similarity = max((span["similarity"] for span in row["spans"]), default=0)
        assert max_similarity == best_local_alignment(texts[doc_id], template)


def test_handles_duplicate_rows_and_empty_input(spark):
    docs_df = corpus(spark, ["MIT License"], (0, "MIT License"), (None, "MIT License"))
    assert [len(row["spans"]) for row in rows_of(find_license_spans(docs_df))] == [1]
    assert rows_of(find_license_spans(corpus(spark, []))) == []
