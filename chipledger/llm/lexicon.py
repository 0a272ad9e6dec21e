"""Fuzzy-match words against a lexicon by traversing its trie with Levenshtein automata.

Each word has an automaton that accepts the strings within a small edit distance of it. Its state is
one bitmask per edit count: bit j is set if the letters read so far can be turned into the word's
first j letters (Wu and Manber, "Fast Text Searching Allowing Errors", 1992). The traversal is
vectorised over many words, and each is pruned from a branch as soon as its state is empty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# A term with this suffix is a stem, and matches as a word prefix.
STEM_WILDCARD = "*"
MAX_EDITS = 2
# Ensures that a term's bitmasks fit in 32 bits, including the allowed edits.
MAX_LETTERS = 28


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term, from 0 to 2 depending on its length.

    Very short terms must match exactly, since any edit produces a different word.
    """
    length = len(term.removesuffix(STEM_WILDCARD))
    return (length >= 4) + (length >= 8)


class Match(NamedTuple):
    """The indices of a matching `word` and `term`, and their edit distance (`edits`)."""

    word: int
    term: int
    edits: int


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    # Maximum edit distance allowed by any term in this subtree.
    budget: int = 0


class Lexicon:
    """A trie of lower-case terms, each a whole word or a stem."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        self._root = _Node()
        for term_id, term in enumerate(terms):
            if not 0 < len(letters := term.removesuffix(STEM_WILDCARD)) <= MAX_LETTERS:
                raise ValueError(f"a term needs 1 to {MAX_LETTERS} letters: {term!r}")
            node = self._root
            for letter in letters:
                node = node.children.setdefault(letter, _Node())
                node.budget = max(node.budget, allowed_edits(term))
            node.terms.append(term_id)

    def matches(self, words: Sequence[str]) -> Iterator[Match]:
        """Yield every word-term pair that is within the term's allowed edit distance."""
        depth = max(map(len, self.terms), default=0) + MAX_EDITS
        position_masks = _letter_position_masks(words, {*"".join(self.terms)}, depth)
        lengths = np.fromiter(map(len, words), np.int64)
        end_masks = np.where(lengths <= depth, 1 << np.minimum(lengths, depth), 0)

        initial_state = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [
            (iter(self._root.children.items()), np.arange(len(words)), initial_state)
        ]
        while stack:
            children, active_ids, state = stack[-1]
            letter, node = next(children, (None, None))
            if node is None:
                stack.pop()
                continue
            state = _advance_state(
                state[: node.budget + 1], position_masks[letter][active_ids]
            )
            if (viable := np.flatnonzero(state[-1])).size:
                active_ids, state = active_ids[viable], [mask[viable] for mask in state]
                for term_id in node.terms:
                    yield from self._accepted(
                        term_id, active_ids, state, end_masks[active_ids]
                    )
                stack.append((iter(node.children.items()), active_ids, state))

    def _accepted(
        self,
        term_id: int,
        words: np.ndarray,
        state: list[np.ndarray],
        end_masks: np.ndarray,
    ) -> Iterator[Match]:
        masks = np.array(state[: allowed_edits(self.terms[term_id]) + 1])
        is_accepted = (
            masks if self.terms[term_id].endswith(STEM_WILDCARD) else masks & end_masks
        ) > 0
        for index in np.flatnonzero(is_accepted[-1]):
            yield Match(int(words[index]), term_id, int(is_accepted[:, index].argmax()))


def _letter_position_masks(
    words: Sequence[str], alphabet: set[str], depth: int
) -> dict[str, np.ndarray]:
    """Map each letter to a bitmask per word of its positions within the first `depth` letters."""
    code_points = np.array(sorted(map(ord, alphabet)), np.uint32)
    char_matrix = np.array(words, f"U{depth}").view(np.uint32).reshape(-1, depth)
    masks = np.zeros((len(code_points), len(words)), np.uint32)
    for position, column in enumerate(char_matrix.T):
        word_ids = np.flatnonzero(np.isin(column, code_points, kind="table"))
        masks[np.searchsorted(code_points, column[word_ids]), word_ids] |= np.uint32(
            1 << position
        )
    return dict(zip(map(chr, code_points), masks))


def _advance_state(
    state: list[np.ndarray], position_masks: np.ndarray
) -> list[np.ndarray]:
    """Return the automaton state after consuming the next letter of a term."""
    next_state = [(state[0] & position_masks) << 1]
    for prev_mask, mask in zip(state, state[1:]):
        # Combine the match, substitution, insertion and deletion transitions.
        next_state.append(
            (mask & position_masks | prev_mask | next_state[-1]) << 1 | prev_mask
        )
    return next_state
