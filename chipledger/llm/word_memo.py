"""A per-task LRU cache for the results of an expensive function of words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chipledger.llm.words import MAX_CACHED_WORD_LENGTH


class WordCache:
    """Memoizes `compute`, which maps an array of words to an array of values.

    Caches up to `capacity` short `words`, most recently used first, so the long tail of a
    vocabulary never evicts its common words. Entries are stored in Arrow arrays, which need a
    fraction of a dict's memory, and cache hits are never converted to Python objects.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 400_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self.words = pa.array([], pa.string())
        self._values = compute(self.words)

    def of(self, words: pa.Array) -> pa.Array:
        """Return the value for each of the non-null `words`, with one lookup per distinct word."""
        encoded = words.cast(pa.string()).dictionary_encode()
        vocab = encoded.dictionary
        # This argument order builds the hash table from the batch, which is the smaller side.
        positions = pc.index_in(self.words, vocab)
        is_hit = positions.is_valid()
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocab)), hits)
        results = pa.concat_arrays(
            [self._values.filter(is_hit), self._compute(vocab.take(misses))]
        )
        order = np.empty(len(vocab), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(vocab))
        values = results.take(order)

        is_short = pc.less_equal(pc.utf8_length(vocab), MAX_CACHED_WORD_LENGTH)

        def merge_lru(latest: pa.Array, cached: pa.Array) -> pa.Array:
            parts = [
                latest.filter(is_short)[: self._capacity],
                cached.filter(pc.invert(is_hit)),
            ]
            return pa.concat_arrays(parts)[: self._capacity]

        self.words, self._values = merge_lru(vocab, self.words), merge_lru(
            values, self._values
        )
        return values.take(encoded.indices)
