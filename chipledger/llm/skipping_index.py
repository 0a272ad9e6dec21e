"""Exact Jaccard similarity search over a bounded number of sets, with two levels of skipping.

The method is from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join", 2017.

Index-level skipping: each token's posting list is split into blocks by set size, and each block
is sorted by the token's position in its set. The later the first common token of two sets, the
smaller their maximum overlap, so a probe scans the start of a block and skips the rest.

Answer-level skipping: a set (the follower) that is very similar to an already probed set (the
leader) needs no probe of its own. Its overlaps are computed incrementally from the leader's
overlaps and the few tokens in which the two differ.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from chipledger.llm.words import lengths_to_offsets, segment_sums
from chipledger.operators.tasks import concat_ranges


class OverlapMatches(NamedTuple):
    """Set ids and the number of tokens each set shares with the query set."""

    sets: np.ndarray
    overlaps: np.ndarray


class SkippingIndex:
    """A positional inverted index over non-empty sets, each an array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        # Composite keys (a, b) are encoded as a * stride + b for sorting and searching.
        self._stride = self._sizes.max() + 1

        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))
        self._tokens = np.sort(set_ids * len(counts) + frequency_ranks[codes]) % len(
            counts
        )
        self._marks = np.zeros(len(counts), bool)

        keys = self._tokens * self._stride + self._sizes[set_ids]
        self._block_keys, blocks, lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self._block_bounds = lengths_to_offsets(lengths)
        self._list_bounds = lengths_to_offsets(np.sort(counts))

        keys = blocks * self._stride + np.arange(len(set_ids)) - self._bounds[set_ids]
        order = np.argsort(keys)
        self._entry_keys = keys[order]
        self._entry_sets = set_ids[order]

    def similar_sets(
        self, query_mask: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set id, ids of sets with similarity >= `threshold`) per set in `query_mask`."""
        # Jaccard distance satisfies the triangle inequality, so every match of a follower also
        # matches its leader at the relaxed threshold.
        follower_threshold = max(threshold, 1 - threshold / 2)
        relaxed_threshold = threshold + follower_threshold - 1
        pending = query_mask.copy()
        for leader in np.flatnonzero(query_mask):
            if not pending[leader]:
                continue
            pending[leader] = False
            matches = self.probe(leader, threshold)
            yield leader, matches.sets

            close_ids = self._at_least(leader, matches, follower_threshold).sets
            if (followers := close_ids[pending[close_ids]]).size:
                pending[followers] = False
                relaxed_matches = self.probe(leader, relaxed_threshold)
                for follower in followers:
                    derived = self.derive(follower, leader, relaxed_matches)
                    yield follower, self._at_least(follower, derived, threshold).sets

    def probe(self, set_id: int, threshold: Fraction) -> OverlapMatches:
        """Query the index for sets with similarity of at least `threshold` to the given set."""
        query_tokens = self._set(set_id)
        candidate_ids = self.candidates(set_id, threshold)
        self._marks[query_tokens] = True
        is_shared = self._marks[
            self._tokens[
                concat_ranges(
                    self._bounds[candidate_ids], self._bounds[candidate_ids + 1]
                )
            ]
        ]
        self._marks[query_tokens] = False
        overlaps = segment_sums(
            is_shared, lengths_to_offsets(self._sizes[candidate_ids])
        )
        return self._at_least(
            set_id, OverlapMatches(candidate_ids, overlaps), threshold
        )

    def candidates(self, set_id: int, threshold: Fraction) -> np.ndarray:
        """Return ids of sets that pass the prefix, length and position filters for `threshold`."""
        # Similar sets overlap by at least `numerator / denominator` of the sum of their sizes.
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        size = int(self._sizes[set_id])
        min_size = math.ceil(threshold * size)
        prefix_keys = self._set(set_id)[: size - min_size + 1] * self._stride
        remaining = size - np.arange(len(prefix_keys))
        max_sizes = np.minimum(
            remaining * denominator // numerator - size, self._stride - 1
        )
        blocks = concat_ranges(
            np.searchsorted(self._block_keys, prefix_keys + min_size),
            np.searchsorted(self._block_keys, prefix_keys + max_sizes, "right"),
        )
        sizes = self._block_keys[blocks] % self._stride
        last_position = (
            sizes * denominator - (size + sizes) * numerator
        ) // denominator
        stops = np.searchsorted(
            self._entry_keys, blocks * self._stride + last_position, "right"
        )
        return np.unique(
            self._entry_sets[concat_ranges(self._block_bounds[blocks], stops)]
        )

    def derive(
        self, follower: int, leader: int, matches: OverlapMatches
    ) -> OverlapMatches:
        """Compute the overlaps of `follower` incrementally from the `matches` of `leader`."""

        def count_difference_overlaps(left_id: int, right_id: int) -> np.ndarray:
            tokens = np.setdiff1d(
                self._set(left_id), self._set(right_id), assume_unique=True
            )
            entries = concat_ranges(
                self._list_bounds[tokens], self._list_bounds[tokens + 1]
            )
            return np.bincount(self._entry_sets[entries], minlength=len(self._sizes))

        delta = count_difference_overlaps(follower, leader) - count_difference_overlaps(
            leader, follower
        )
        return OverlapMatches(matches.sets, matches.overlaps + delta[matches.sets])

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _at_least(
        self, set_id: int, matches: OverlapMatches, threshold: Fraction
    ) -> OverlapMatches:
        union_sizes = self._sizes[set_id] + self._sizes[matches.sets] - matches.overlaps
        is_similar = (
            matches.overlaps * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        return OverlapMatches(matches.sets[is_similar], matches.overlaps[is_similar])
