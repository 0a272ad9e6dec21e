"""Pack documents into training sequences in order, choosing the lowest-cost split points.

The documents are concatenated into one stream of token ids, ordered by `doc_id`. Dynamic
programming finds the sequence boundaries that minimise padding plus a penalty for every split
inside a document. A monotonic queue keeps this linear in the number of candidate split points.

The stream is divided into *runs* of roughly equal text size that are packed in parallel, at the
cost of one partially filled sequence per run. Runs depend only on the data, so the result is
independent of input partitioning. Texts are shuffled once, and token ids are never shuffled.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id, get_tokenizer_path
from chipledger.llm.encoding import ID_TYPE, Encoder, sentence_end_ids
from chipledger.llm.words import lengths_to_offsets, sanitize_utf8
from chipledger.operators.ordering import SortedGroups
from chipledger.operators.tasks import make_portable, concat_ranges
from chipledger.sources.scratch import workspace
from chipledger.sources.tables import read_table

# Caps the broadcast of each run's first doc id at 32 MB. A larger corpus gets longer runs.
_MAX_RUNS = 1 << 22
_ROW_BYTES = 16
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length (`window`), end-of-document token id, and split penalties.

    Penalties are measured in padding tokens. Splitting between documents is free, and splitting
    between sentences costs `sentence_penalty`. A long sentence may also be split every `stride`
    tokens, at a cost of `truncation_penalty`.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 32
    truncation_penalty: int = 128
    stride: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise ValueError("stride must lie between 1 and the window")


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the lowest-cost split points from the first to the last of the sorted `positions`.

    Adjacent positions must be at most `window` apart. Total padding is `window` per sequence minus
    a constant, so the cost of ending a sequence at a position doesn't depend on where it starts,
    and the best start is simply the lowest-cost position within the window.
    """
    predecessors = {}
    candidates = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while candidates[0][1] < position - window:
            candidates.popleft()
        cost, predecessors[position] = candidates[0]
        cost += window + penalty
        while candidates and candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def pack_sequences(
    docs: DataFrame,
    tokenizer: str | None = None,
    rules: PackingConfig = PackingConfig(),
    run_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document piece in a sequence; every token is in exactly one piece.

    A piece has `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id`, its `offset` in that sequence (pieces are contiguous), and its token `ids` as
    little-endian 32-bit integers. Sequence ids follow stream order, with gaps between runs.
    `tokenizer` is the path to a `tokenizers` file, by default word_bpe_49k.json in TOKENIZER_DIR.

    A null or empty text encodes to just the end-of-document token, and a long text spans several
    sequences. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping
    the text that sorts last. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(
        tokenizer or get_tokenizer_path("word_bpe_49k.json")
    ).read_text(encoding="utf-8")
    packer = _RunPacker(tokenizer_json, sentence_end_ids(tokenizer_json), rules)

    def pack_run(run: pa.Table) -> pa.Table:
        return packer.pack(run)

    return (
        _assign_runs(select_docs_with_id(docs), run_bytes)
        .withColumn("text", sanitize_utf8("text").cast("binary"))
        .groupBy("run")
        .applyInArrow(make_portable(pack_run), _PIECE_SCHEMA)
    )


@dataclass
class _RunPacker:
    """Packs one run at a time. Each task has its own instance and reuses one encoder across runs."""

    definition: str
    sentence_ends: np.ndarray
    rules: PackingConfig

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self.definition)

    def pack(self, run: pa.Table) -> pa.Table:
        texts_by_id = dict(
            sorted(zip(run["doc_id"].to_pylist(), run["text"].to_pylist()))
        )
        encoded = self._encoder.encode([*texts_by_id.values()])
        pa.default_memory_pool().release_unused()
        return _pieces(
            run["run"][0].as_py(),
            [*texts_by_id],
            encoded,
            self.sentence_ends,
            self.rules,
        )


def _assign_runs(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Add a `run` column that buckets documents into id ranges of about `run_bytes` of text."""
    spark = texts.sparkSession
    with workspace(spark) as materialize:
        sizes = materialize(
            texts.select("doc_id", (F.octet_length("text") + _ROW_BYTES).alias("bytes"))
        )
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        cumulative_sizes = SortedGroups.of(sizes, [], ["doc_id"]).with_sum_before(
            "before", F.col("bytes")
        )
        run_id = F.expr(f"before DIV {max(run_bytes, total_bytes // _MAX_RUNS + 1)}")
        run_starts = (
            cumulative_sizes.rows()
            .groupBy(run_id)
            .agg(F.min("doc_id").alias("id"))
            .select("id")
            .toArrow()
        )
    first_ids = spark.sparkContext.broadcast(np.unique(run_starts["id"].to_numpy()))

    def lookup_run_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(first_ids.value, doc_ids.to_numpy(), "right") - 1
        )

    return texts.withColumn(
        "run", F.arrow_udf(make_portable(lookup_run_ids), "bigint")("doc_id")
    )


def _find_split_candidates(
    stream: np.ndarray,
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    rules: PackingConfig,
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions in the token stream and the penalty for each."""
    sentence_boundaries = (
        np.flatnonzero(np.isin(stream, sentence_ends, kind="table")) + 1
    )
    # Keep the end-of-document token with the document's last sentence.
    boundary_splits = np.union1d(
        doc_offsets, np.setdiff1d(sentence_boundaries, doc_offsets - 1, True)
    )
    n_strides = (np.diff(boundary_splits) - 1) // rules.stride
    stride_splits = np.repeat(boundary_splits[:-1], n_strides) + rules.stride * (
        concat_ranges(0 * n_strides, n_strides) + 1
    )
    positions = np.sort(np.concatenate([boundary_splits, stride_splits]))
    penalties = np.full(len(positions), rules.sentence_penalty)
    penalties[np.searchsorted(positions, stride_splits)] = rules.truncation_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pieces(
    run_id: int,
    doc_ids: list[int],
    encoded: list[bytes],
    sentence_ends: np.ndarray,
    rules: PackingConfig,
) -> pa.Table:
    """Pack one run of encoded documents."""
    end_token = np.array(rules.end_id, ID_TYPE).tobytes()
    stream = np.frombuffer(end_token.join(encoded) + end_token, ID_TYPE)
    doc_tokens = np.array([len(ids) // ID_TYPE.itemsize + 1 for ids in encoded])
    doc_offsets = lengths_to_offsets(doc_tokens)
    splits = np.array(
        find_optimal_splits(
            *_find_split_candidates(stream, doc_offsets, sentence_ends, rules),
            rules.window,
        )
    )

    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    stops = piece_offsets[1:]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.table(
        {
            "doc_id": np.array(doc_ids)[doc_idx],
            "start": starts - doc_offsets[doc_idx],
            "length": stops - starts,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": (run_id << 32) + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": [stream[start:stop].tobytes() for start, stop in zip(starts, stops)],
        }
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, with a checksum of each piece's token ids."""
    return pack_sequences(read_table(spark, data_dir, DOCUMENTS), tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
