"""Split texts into passages and extract language-agnostic features from each."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chipledger.llm.words import Words, lengths_to_offsets, split_words
from chipledger.operators.tasks import concat_ranges

PASSAGE_WORDS = 48

_BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>[]{}=_",
    bytes(range(0x80, 0x100)),
)
# The last class is a catch-all for any other byte.
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES) if b in byte_class),
            _NUM_BYTE_CLASSES - 1,
        )
        for b in range(256)
    ]
)
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 9, 12, 16, 32)
NUM_FEATURES = _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + 6


class Bags(NamedTuple):
    """One row of `features` per passage. Text `i` spans rows `bounds[i]` to `bounds[i + 1]`."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags for the texts at the given indices."""
        starts = self.bounds[indices]
        stops = self.bounds[indices + 1]
        return Bags(
            self.features[concat_ranges(starts, stops)],
            lengths_to_offsets(stops - starts),
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to 48 words and compute their features.

    Features cover a passage's character and word length distributions, its size, and how much it
    repeats itself and the preceding text. A text with no words has one passage.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    position = np.arange(len(text_idx)) - words.bounds[text_idx]
    passage_idx = (
        offsets[text_idx] + position * passage_counts[text_idx] // word_counts[text_idx]
    )

    def sum_by_passage(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(passage_idx, weights, offsets[-1])

    class_counts = _count_byte_classes(words)
    word_bytes = class_counts.sum(axis=0)
    n_words = np.maximum(sum_by_passage(None), 1)
    n_bytes = np.maximum(sum_by_passage(word_bytes[words.codes]), 1)
    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, word_bytes, "right")[words.codes]
    n_bins = len(_LENGTH_BIN_EDGES) + 1
    length_histogram = np.bincount(
        length_bin * offsets[-1] + passage_idx, minlength=n_bins * offsets[-1]
    )

    n_codes = len(words.vocabulary) + 1
    prev_codes = np.where(position > 0, np.roll(words.codes, 1), n_codes - 1)
    repeat_masks = (
        words.codes == prev_codes,
        _duplicate_mask(passage_idx * n_codes + words.codes),
        _duplicate_mask((text_idx * n_codes + prev_codes) * n_codes + words.codes),
    )
    columns = [
        *(sum_by_passage(counts[words.codes]) / n_bytes for counts in class_counts),
        *length_histogram.reshape(n_bins, -1) / n_words,
        *(sum_by_passage(mask) / n_words for mask in repeat_masks),
        np.log(n_words),
        np.log(n_bytes / n_words),
        1 / n_words,
    ]
    return Bags(np.column_stack(columns).astype(np.float32), offsets)


def _count_byte_classes(words: Words) -> np.ndarray:
    """Return byte counts with one row per byte class and one column per vocabulary word."""
    vocab = words.vocabulary.cast(pa.large_binary())
    offsets = np.frombuffer(vocab.buffers()[1], np.int64, len(vocab) + 1)
    byte_classes = _BYTE_TO_CLASS[
        np.frombuffer(vocab.buffers()[2], np.uint8, offsets[-1])
    ]
    flat_idx = byte_classes * len(vocab) + np.repeat(
        np.arange(len(vocab)), np.diff(offsets)
    )
    return (
        np.bincount(flat_idx, minlength=_NUM_BYTE_CLASSES * len(vocab))
        .reshape(_NUM_BYTE_CLASSES, -1)
        .astype(float)
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
