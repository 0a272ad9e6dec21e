"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

WordPiece splits a word by repeatedly taking the longest prefix found in the vocabulary. A naive
implementation rescans characters after every split. Here each node of the vocabulary trie stores
a failure link to the node where matching resumes, and the number of tokens emitted by following
it (Song et al., "Fast WordPiece Tokenization", 2021). No shuffle is required.
"""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from chipledger.llm.corpus import DOCUMENTS, get_tokenizer_path
from chipledger.llm.words import (
    MAX_CACHED_WORD_LENGTH,
    map_texts,
    split_words,
    segment_sums,
)
from chipledger.sources.tables import read_table

CONTINUATION_PREFIX = "##"
_WORD_PATTERN = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]
_WORD_START, _MID_WORD, _NOWHERE = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class WordPieceAutomaton:
    """A trie over a WordPiece vocabulary in which `##` marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _MID_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_MID_WORD, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        stripped = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if stripped == piece else _MID_WORD
        for character in stripped:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return (next node, tokens emitted)."""
        n_tokens = 0
        while self._failure[node] != _NOWHERE:
            n_tokens += self._popped[node]
            node = self._failure[node]
            if character in self._children[node]:
                return self._children[node][character], n_tokens
        return _NOWHERE, 0

    def count(self, word: str) -> int:
        """Return the number of tokens in `word`, or 0 if it cannot be tokenized greedily."""
        children = self._children
        node = _WORD_START
        n_tokens = 0
        for character in word:
            if (next_node := children[node].get(character)) is None:
                next_node, n_popped = self._fail(node, character)
                if next_node == _NOWHERE:
                    return 0
                n_tokens += n_popped
            node = next_node
        while node not in (_MID_WORD, _NOWHERE):
            n_tokens += self._popped[node]
            node = self._failure[node]
        return n_tokens if node == _MID_WORD else 0


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece `.model` file."""
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as lines:
            return [line.rstrip("\n") for line in lines]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    # SentencePiece marks word-initial pieces, whereas WordPiece marks continuation pieces.
    return [
        piece[1:] if piece[0] == "▁" else CONTINUATION_PREFIX + piece
        for piece in pieces
    ]


def word_piece_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` (unknown words) for each row.

    Text is split on whitespace, and each punctuation mark counts as a word. A word that cannot be
    tokenized counts as one unknown token. Words and texts may have any length; each task caches
    only short words.

    All three counts are zero for null or empty text. Rows are processed independently, so
    duplicates and rows with a null id are preserved. Empty input returns an empty DataFrame.
    """
    automaton = WordPieceAutomaton(vocabulary)
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    counts = map_texts("text", lambda: _make_token_counter(automaton), schema)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


class _WordCountCache(dict):
    """A cache of word, token and unknown word counts for short whitespace-delimited strings."""

    def __init__(self, automaton: WordPieceAutomaton) -> None:
        self._pieces = automaton.count

    def __missing__(self, text: str) -> tuple[int, int, int]:
        token_counts = [
            *map(
                self._pieces, [text] if text.isalnum() else _WORD_PATTERN.findall(text)
            )
        ]
        n_unknown = token_counts.count(0)
        counts = len(token_counts), sum(token_counts) + n_unknown, n_unknown
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            self[text] = counts
        return counts


def _make_token_counter(
    automaton: WordPieceAutomaton,
) -> Callable[[pa.Array], pa.Array]:
    cache = _WordCountCache(automaton)

    def count_batch(texts: pa.Array) -> pa.Array:
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        words = split_words(texts)
        counts = np.fromiter(
            map(cache.__getitem__, words.vocabulary.tolist()), (np.int64, 3)
        )
        totals = [
            segment_sums(column[words.codes], words.bounds) for column in counts.T
        ]
        return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

    return count_batch


def count_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the WordPiece tokens in each document, to size a training run or a data mix.

    `vocabulary` is a path for `read_vocabulary`. Defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    """
    pieces = read_vocabulary(vocabulary or get_tokenizer_path("piece_bpe_32k.model"))
    return word_piece_counts(read_table(spark, data_dir, DOCUMENTS), pieces)
