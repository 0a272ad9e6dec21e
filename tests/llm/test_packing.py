"""Test sequence packing with exact round trips, and its split points against exhaustive search."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chipledger.llm.corpus import get_tokenizer_path
from chipledger.llm.encoding import Encoder
from chipledger.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    pack_sequences,
)
from chipledger.llm.words import MAX_CACHED_WORD_LENGTH
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_prose
from tests.support import assert_same_rows, load_rows, rows_of


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    path = get_tokenizer_path(request.param)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_file(path)


def encode_token_bytes(tokenizer, text, *extra_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


def group_and_check_sequences(segments_df, window):
    """Return each sequence's ordered segments, asserting they are contiguous from 0 and fit `window`."""
    sequences = defaultdict(list)
    for segment in sorted(
        rows_of(segments_df), key=lambda row: (row["sequence_id"], row["offset"])
    ):
        sequences[segment["sequence_id"]].append(segment)
    for segments in sequences.values():
        *offsets, size = accumulate(
            (segment["length"] for segment in segments), initial=0
        )
        assert offsets == [segment["offset"] for segment in segments] and size <= window
    return list(sequences.values())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    positions = [0, *accumulate(size for size, _ in steps)]
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(splits):
        return sum(
            6 - (b - a) + penalty[b] if b - a <= 6 else np.inf
            for a, b in pairwise(splits)
        )

    interior = positions[1:-1]
    candidates = (
        subset
        for size in range(len(positions))
        for subset in combinations(interior, size)
    )
    splits = find_optimal_splits(positions, list(penalty.values()), 6)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


FRAGMENTS = [*" \t\n\x0b\x1c .,!?'1_ßÉΣİ́", "The", "it's", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_encoder_ids_match_tokenizer(encoder_and_tokenizer, text):
    encoder, tokenizer = encoder_and_tokenizer
    assert encoder.encode([text.encode()]) == [encode_token_bytes(tokenizer, text)]


def test_sequences_preserve_document_tokens_in_order(spark, as_on_a_cluster, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "## ###",
        *(generate_prose(size, seed=size) for size in range(0, 900, 15)),
    ]
    docs_df = corpus(spark, texts, (3, "x"), (3, "a lesser text"), (None, "no id"))
    config = PackingConfig(window=256)
    segments_df = pack_sequences(docs_df, rules=config, run_bytes=20_000)
    token_stream = [
        segment["ids"]
        for sequence in group_and_check_sequences(segments_df, 256)
        for segment in sequence
    ]
    assert b"".join(token_stream) == b"".join(
        encode_token_bytes(tokenizer, text, 2) for text in texts
    )

    repacked_df = pack_sequences(docs_df.repartition(3), rules=config, run_bytes=20_000)
    assert_same_rows(rows_of(repacked_df), rows_of(segments_df))


def test_splits_at_sentence_boundaries(spark, tokenizer):
    docs_df = corpus(spark, [generate_prose(900, seed) for seed in range(5)])
    for sequence in group_and_check_sequences(
        pack_sequences(docs_df, rules=PackingConfig(window=256)), 256
    ):
        assert sequence[-1]["ids"].endswith(
            (encode_token_bytes(tokenizer, "."), encode_token_bytes(tokenizer, "", 2))
        )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(pack_sequences(corpus(spark, []))) == []


def test_job_packs_every_token_with_minimal_padding(spark, medium_dir, tokenizer):
    docs = load_rows(medium_dir, "documents")
    remaining = {
        row["doc_id"]: encode_token_bytes(tokenizer, row["text"], 2) for row in docs
    }
    total_tokens = sum(map(len, remaining.values())) // 4
    sequences = group_and_check_sequences(pack_documents(spark, medium_dir), 4096)
    for segment in (segment for sequence in sequences for segment in sequence):
        ids = remaining[segment["doc_id"]]
        n_bytes = 4 * segment["length"]
        assert len(ids) == 4 * (segment["doc_tokens"] - segment["start"])
        assert segment["ids_crc32"] == zlib.crc32(ids[:n_bytes])
        remaining[segment["doc_id"]] = ids[n_bytes:]
    assert not any(remaining.values())
    assert total_tokens / (4096 * len(sequences)) > 0.99


def test_long_words_are_encoded_but_not_cached(tokenizer):
    encoder = Encoder(tokenizer.to_str())
    text = "short " + "ab" * 2_000
    [ids] = encoder.encode([text.encode()])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    cached_words = encoder._word_ids.words.to_pylist()
    assert "short" in cached_words
    assert max(map(len, cached_words)) <= MAX_CACHED_WORD_LENGTH
