"""Find lexicon terms in texts, and weight them by context to tell direct from reported use."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chipledger.llm.lexicon import Lexicon
from chipledger.llm.word_memo import WordCache
from chipledger.llm.words import split_words

# Symbols between letters stay in the word, as they are commonly used for obfuscation.
WORD = re.compile(r"[^\W_]+(?:[!@$*][^\W_]+)*")
WINDOW, CUE_WINDOW = 12, 3

_OPEN_QUOTE = re.compile(r"""(?:^|[\s(:\[])["“„«‘'](?:[^"“”»’']|(?<=\w)['’](?=\w))*$""")
_CLOSED_QUOTE = re.compile(r"""["“”»’'](?!\w)""")
_ANY_QUOTE = r"""["“”„«»‘]|(^|[^\pL\pN_])['’]|['’]($|[^\pL\pN_])"""
_QUOTED_WEIGHT = 0.2
# Cue words that appear shortly before a term, and the multiplier they apply to its weight.
_CONTEXT_CUES = (
    (
        {
            "said",
            "says",
            "wrote",
            "called",
            "calls",
            "quote",
            "quoted",
            "word",
            "term",
            "slur",
        },
        0.5,
    ),
    ({"not", "never", "isn", "aren", "nicht", "nunca", "jamais"}, 0.7),
    ({"you", "your", "yourself", "u", "ur"}, 1.5),
)


def context_weight(before: Sequence[str], after: Sequence[str]) -> float:
    """Return a term's abuse weight, given the lower-case, space-separated tokens around it.

    The weight is 1 by default, higher if the term targets the reader, and lower if it is quoted,
    reported or negated. The adjacent tokens hold characters attached to the term, and may be empty.
    """
    is_quoted = _CLOSED_QUOTE.search(" ".join(after)) and _OPEN_QUOTE.search(
        " ".join(before)
    )
    weight = _QUOTED_WEIGHT if is_quoted else 1.0
    preceding_words = WORD.findall(" ".join(before[-CUE_WINDOW - 1 :]))
    for cues, factor in _CONTEXT_CUES:
        if not cues.isdisjoint(preceding_words) and not (is_quoted and factor > 1):
            weight *= factor
    return weight


class Mention(NamedTuple):
    """A matched `word`, its nearest `term`, edit distance (`edits`) and context weight (`force`)."""

    word: str
    edits: int
    term: int
    force: float


class MentionFinder:
    """Finds lexicon terms in batches of texts, caching which short words have no match."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._is_suspect = WordCache(partial(_contains_term, lexicon))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[Mention]]]:
        """Yield the word count and all mentions for each text."""
        vocabulary, token_ids, offsets = split_words(pc.utf8_lower(texts))
        is_candidate = self._is_suspect.of(pc.ascii_trim(vocabulary, punctuation))
        matches_by_token = self._look_up(vocabulary.filter(is_candidate).to_pylist())
        hits = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)[token_ids])
        hits_per_text = np.split(hits, np.searchsorted(hits, offsets[1:-1]))
        tokens = vocabulary.to_numpy(zero_copy_only=False)[token_ids].tolist()
        quote_positions = [
            -1,
            *np.flatnonzero(_contains_quote(vocabulary)[token_ids]).tolist(),
            len(tokens),
        ]
        for (start, stop), positions in zip(pairwise(offsets.tolist()), hits_per_text):
            mentions = []
            for position in positions.tolist():
                low = max(start, position - WINDOW)
                high = min(stop, position + 1 + WINDOW)
                # Include the nearest quotation marks in the context, however far away they are.
                prev_quote = quote_positions[bisect_left(quote_positions, low) - 1]
                next_quote = quote_positions[bisect_left(quote_positions, high)]
                before = (
                    tokens[max(start, prev_quote) : prev_quote + 1]
                    + tokens[low:position]
                )
                after = (
                    tokens[position + 1 : high]
                    + tokens[next_quote : min(stop, next_quote + 1)]
                )
                for prefix, word, suffix, best_match in matches_by_token[
                    tokens[position]
                ]:
                    weight = context_weight([*before, prefix], [suffix, *after])
                    mentions.append(Mention(word, *best_match, weight))
            yield stop - start, mentions

    def _look_up(self, pieces: list[str]) -> dict[str, list[tuple]]:
        """Map each token to its matching words, with their surrounding characters and best match."""
        best_matches = _nearest_terms(
            self._lexicon, list({*WORD.findall(" ".join(pieces))})
        )
        return {
            token: [
                (
                    token[max(start - WINDOW, 0) : start],
                    token[start:end],
                    token[end : end + WINDOW],
                    match,
                )
                for start, end in map(re.Match.span, WORD.finditer(token))
                if (match := best_matches.get(token[start:end]))
            ]
            for token in pieces
        }


def _nearest_terms(lexicon: Lexicon, words: list[str]) -> dict[str, tuple[int, int]]:
    """Map each matching word to its minimum edit distance and the first term id at that distance."""
    matches = [
        (edits, term_id, words[word_id])
        for word_id, term_id, edits in lexicon.matches(words)
    ]
    return {
        word: (edits, term_id) for edits, term_id, word in sorted(matches, reverse=True)
    }


def _contains_term(lexicon: Lexicon, pieces: pa.Array) -> pa.Array:
    """Flag tokens that contain a matching word. Most tokens are one word and need no splitting."""
    tokens = pieces.to_numpy(zero_copy_only=False)
    is_word = np.fromiter(map(str.isalnum, tokens), bool)
    words, token_ids = tokens[is_word].tolist(), np.flatnonzero(is_word).tolist()
    for token_id in np.flatnonzero(~is_word).tolist():
        words += WORD.findall(tokens[token_id])
        token_ids += [token_id] * (len(words) - len(token_ids))
    has_match = np.zeros(len(pieces), bool)
    has_match[[token_ids[match.word] for match in lexicon.matches(words)]] = True
    return pa.array(has_match)


def _contains_quote(pieces: pa.Array) -> np.ndarray:
    """Flag tokens that contain a quotation mark, skipping the regex for alphanumeric tokens."""
    has_quote = ~pc.utf8_is_alnum(pc.ascii_rtrim(pieces, ".,")).to_numpy(
        zero_copy_only=False
    )
    has_quote[has_quote] = pc.match_substring_regex(
        pieces.filter(has_quote), _ANY_QUOTE
    )
    return has_quote
