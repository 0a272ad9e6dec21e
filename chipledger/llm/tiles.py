"""Process one tile of the Jaccard join: a pair of document blocks that share an anchor.

Each tile is processed in two passes. The filter pass uses a small bitmap per document to prune
those that cannot have a match in the tile (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). The
verification pass runs an exact search on the texts of the remaining documents.
"""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa

from chipledger.llm.shingles import Shingles
from chipledger.llm.skipping_index import SkippingIndex

# Bitmap bits to allocate per shingle by which a similar set may differ.
_BITS_PER_DIFFERENCE = 4


def parity_bitmap(tokens: np.ndarray, threshold: Fraction) -> bytes:
    """Build a bitmap by flipping one bit per token.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference. The length is a power of two, so a longer bitmap can be XOR-folded to match a
    shorter one.
    """
    numerator, denominator = threshold.as_integer_ratio()
    n_bits = max(
        64,
        1
        << (
            _BITS_PER_DIFFERENCE * len(tokens) * (denominator - numerator) // numerator
        ).bit_length(),
    )
    return np.packbits(
        np.bincount(tokens.view("i8") & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmap.reshape(-1, width))


class Tile:
    """The documents in blocks `low` and `high`, each with its `lower_anchors`."""

    def __init__(self, rows: pa.Table) -> None:
        self._ids, first_indices = np.unique(
            rows["doc_id"].to_numpy(), return_index=True
        )
        self._rows = rows.take(first_indices)
        self._blocks = self._rows["block"].to_numpy()
        self._low = rows["low"][0].as_py()
        self._high = rows["high"][0].as_py()
        self._lower_anchors = self._rows["lower_anchors"].to_pylist()
        docs_by_anchor = defaultdict(list)
        for doc_idx, anchors in enumerate(self._lower_anchors):
            for anchor in anchors:
                docs_by_anchor[anchor].append(doc_idx)
        self._seated = {
            anchor: np.array(indices) for anchor, indices in docs_by_anchor.items()
        }

    def _opposite(self, doc_idx: int) -> np.ndarray:
        """Return a mask of the documents whose pair with `doc_idx` belongs only to this tile."""
        mask = self._blocks == self._low + self._high - self._blocks[doc_idx]
        mask[doc_idx] = False
        for anchor in self._lower_anchors[doc_idx]:
            mask[self._seated[anchor]] = False
        return mask

    def plausible(self, threshold: Fraction) -> pa.Table:
        """Return the anchor assignments of documents that pass the size and `bitmap` filters."""
        numerator, denominator = threshold.as_integer_ratio()
        sizes = self._rows["n_shingles"].to_numpy()
        bitmaps = [
            np.frombuffer(bitmap, np.uint64)
            for bitmap in self._rows["bitmap"].to_pylist()
        ]
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        passes_filter = np.zeros(len(sizes), bool)
        for width in set(widths):
            same_width = widths == width
            candidates = np.flatnonzero(
                (widths >= width)
                & (sizes * numerator <= sizes[same_width].max() * denominator)
            )
            folded = np.array(
                [_fold_bitmap(bitmaps[candidate], width) for candidate in candidates]
            )
            for doc_idx in np.flatnonzero(same_width):
                hamming = np.bitwise_count(folded ^ bitmaps[doc_idx]).sum(
                    axis=1, dtype=np.int64
                )
                min_distance = np.maximum(
                    hamming, abs(sizes[candidates] - sizes[doc_idx])
                )
                may_match = min_distance * (denominator + numerator) <= (
                    sizes[candidates] + sizes[doc_idx]
                ) * (denominator - numerator)
                if (
                    matches := candidates[
                        may_match & self._opposite(doc_idx)[candidates]
                    ]
                ).size:
                    passes_filter[matches] = passes_filter[doc_idx] = True
        return self._rows.select(["anchor", "doc_id", "settled"]).filter(passes_filter)

    def forest(self, width: int, threshold: Fraction) -> pa.Table:
        """Return the link count and connected component `root` of each `leader` linked in the tile.

        Each link is weighted by the number of `copies` of the matched document.
        """
        index = SkippingIndex(
            Shingles(self._rows["text"].combine_chunks(), width).sets()
        )
        copies = self._rows["copies"].to_numpy()
        links = np.zeros(len(copies), np.int64)
        roots = self._ids.copy()
        for doc_idx, similar in index.similar_sets(
            self._blocks == self._low, threshold
        ):
            matches = similar[self._opposite(doc_idx)[similar]]
            links[doc_idx] += copies[matches].sum()
            if self._low != self._high:
                links[matches] += copies[doc_idx]
            if (roots[matches] != roots[doc_idx]).any():
                roots[np.isin(roots, roots[matches])] = roots[doc_idx]
        return pa.table({"leader": self._ids, "root": roots, "links": links}).filter(
            links > 0
        )
