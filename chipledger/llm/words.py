"""Tokenization and batching helpers for operators that process Arrow batches inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import null_to_empty
from chipledger.operators.tasks import make_portable

# Words with more code points than this are not cached, which also bounds a cache's size in bytes.
MAX_CACHED_WORD_LENGTH = 64
_SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """The concatenated words of several texts, dictionary-encoded as `codes` into a `vocabulary`.

    Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace (space and character codes 9 to 13)."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, each about 2 MB or a single text, to bound memory use."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // _SLICE_BYTES, prepend=-1)).tolist()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    # Workers are reused across tasks and would otherwise hold this memory while other stages run.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    Each batch is held both off-heap and in the Python worker, and can reach 64 MB by default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _SLICE_BYTES)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Map a text column slice by slice, using a function `make_mapper` creates once per task."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in filter(len, batches):
            yield pa.concat_arrays(
                [mapper(texts[part]) for part in iter_batch_slices(texts)]
            )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(make_portable(map_batches), result_type)(sanitize_utf8(text))
