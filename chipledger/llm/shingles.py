"""Build sets of 64-bit word shingle hashes and a global ordering that puts rare shingles first.

Any ordering finds all similar sets, but a good one minimizes prefix overlap between unrelated
documents: shingles made of the rarest words come first, and those repeated across many documents
come last. Word and shingle frequencies are counted over the whole corpus in fixed-size tables.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chipledger.llm.words import lengths_to_offsets, iter_batch_slices, split_words
from chipledger.operators.tasks import make_portable, concat_ranges

_WORD_CELLS = 1 << 20
_SHINGLE_CELLS = 1 << 22
_PAGE_CELLS = 1 << 17
_PAGE_SCHEMA = "page int, counts binary"
_FAN_IN = 1000
# A shingle's rank is stored in the top byte of its hash. Ranks for repeated shingles start here.
_REPEATED_RANK = 192


class Shingles:
    """Shingles for a batch of texts, including duplicates.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words yields a single shingle of all its words. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
        self.word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        self.word_counts = np.bincount(words.codes, minlength=len(vocabulary))

        # Pad each text so that a window never crosses into the next one.
        lengths = np.diff(words.bounds)
        starts = lengths_to_offsets(lengths + width)
        self._padded = np.full(starts[-1], len(vocabulary))
        self._padded[concat_ranges(starts[:-1], starts[:-1] + lengths)] = words.codes
        shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
        self._starts = concat_ranges(starts[:-1], starts[:-1] + shingle_counts)
        self._bounds = lengths_to_offsets(shingle_counts)
        self._width = width
        weights = [
            np.uint64(xxh3_64_intdigest(bytes(offset)) | 1) for offset in range(width)
        ]
        self.hashes = self._weighted_sums(self.word_hashes, weights)

    def _weighted_sums(self, word_values: np.ndarray, weights: list) -> np.ndarray:
        values = np.append(word_values, word_values.dtype.type(0))[self._padded]
        stop = len(values) - self._width
        sums = sum(
            values[offset : stop + offset] * weight
            for offset, weight in enumerate(weights)
        )
        return sums[self._starts]

    def sets(self) -> list[np.ndarray]:
        """Return the distinct shingles of each text."""
        return self._per_text(self.hashes)

    def ordered_sets(self, levels: np.ndarray) -> list[np.ndarray]:
        """Return each text's distinct shingles, rarest first according to `frequency_levels`."""
        word_levels = levels[_word_cells(self.word_hashes)].astype(np.int32)
        mean_word_levels = (
            self._weighted_sums(word_levels, [1] * self._width) // self._width
        )
        ranks = np.maximum(
            mean_word_levels, levels[_shingle_cells(self.hashes)]
        ).astype(np.uint64)
        return self._per_text(ranks << 56 | self.hashes >> 8)

    def _per_text(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_runs = map(np.sort, np.split(values, self._bounds[1:-1]))
        return [np.append(run[:1], run[1:][run[1:] != run[:-1]]) for run in sorted_runs]


def _word_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) % _WORD_CELLS


def _shingle_cells(hashes: np.ndarray) -> np.ndarray:
    return _WORD_CELLS + (hashes >> 32).astype(np.int64) % _SHINGLE_CELLS


def frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Build a 5 MB lookup table of quantized word and shingle frequencies in the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_CELLS + _SHINGLE_CELLS, np.float32)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                shingles = Shingles(batch["text"][batch_slice], width)
                word_counts = shingles.word_counts.astype(np.float32)
                np.add.at(counts, _word_cells(shingles.word_hashes), word_counts)
                np.add.at(counts, _shingle_cells(shingles.hashes), np.float32(1))
        yield _compress_pages(dict(enumerate(counts.reshape(-1, _PAGE_CELLS))))

    pages = texts.select("text").mapInArrow(
        make_portable(count_partition), _PAGE_SCHEMA
    )
    pages = pages.withColumn("lot", F.floor(F.spark_partition_id() / _FAN_IN))
    for partition_keys in (["page", "lot"], ["page"]):
        shuffled = pages.repartition(*partition_keys).sortWithinPartitions("page")
        pages = shuffled.select("page", "counts").mapInArrow(
            make_portable(_sum_pages), _PAGE_SCHEMA
        )

    counts = np.zeros(_WORD_CELLS + _SHINGLE_CELLS, np.float32)
    for page, compressed in pages.collect():
        counts.reshape(-1, _PAGE_CELLS)[page] = _decompress_page(compressed)
    word_freqs = counts[:_WORD_CELLS]
    shingle_freqs = counts[_WORD_CELLS:]
    # Many shingles hash to each cell, so only a count well above the median indicates repetition.
    median_freq = np.median(shingle_freqs)
    excess = np.maximum(shingle_freqs - median_freq, 1)
    shingle_levels = np.where(
        excess > 8 + 4 * np.sqrt(median_freq), _REPEATED_RANK + np.log2(excess), 0
    )
    word_levels = np.minimum(4 * np.log2(1 + word_freqs), _REPEATED_RANK - 1)
    return np.concatenate([word_levels, shingle_levels]).astype(np.uint8)


def _compress_pages(pages: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [pa.compress(page, "zstd", asbytes=True) for page in pages.values()]
    return pa.record_batch(
        {"page": pa.array(list(pages), pa.int32()), "counts": counts}
    )


def _decompress_page(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 4 * _PAGE_CELLS, "zstd"), np.float32)


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for page, page_rows in groupby(rows, key=itemgetter(0)):
        yield _compress_pages(
            {page: sum(_decompress_page(compressed) for _, compressed in page_rows)}
        )
