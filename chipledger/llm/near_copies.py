"""Near-duplicate grouping by an exact self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are grouped, and only the first, the *leader*, is joined.
2. Prefix filtering: two similar sets share one of their first shingles in the order defined by
   `shingles`. Each prefix shingle's posting list is assigned to its lowest id, the *anchor*. An
   anchor's lists form its *anchor group*, so near duplicates co-occur in a few groups rather than
   once per shingle.
3. Each anchor group is split into blocks of bounded size, and a task processes a *tile* of two
   blocks. A pair is compared only under its lowest shared anchor. Bitmaps determine which texts a
   tile needs, and a `SkippingIndex` then finds the links among them.
4. Each tile returns link counts and a spanning forest, never pairs. The forests are then merged
   into connected components.

The first pass compares only adjacent blocks, which is enough to connect a cluster of near
duplicates of any size. Members of an anchor group's largest component are then *resolved* (the
`settled` column). A second pass processes all remaining tiles except those of two resolved blocks,
whose links could not change any component.

Only the texts that some tile needs are shuffled. Shingles are compared by hash.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id, only
from chipledger.llm.shingles import Shingles, frequency_levels
from chipledger.llm.tiles import Tile, parity_bitmap
from chipledger.llm.words import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    iter_batch_slices,
)
from chipledger.operators.components import connected_components
from chipledger.operators.grouping import skew_join, with_group_aggregates
from chipledger.operators.screening import possibly_among
from chipledger.operators.tasks import make_portable
from chipledger.sources.scratch import Stage, stage, workspace
from chipledger.sources.tables import read_table

_TILE_KEYS = ("anchor", "low", "high")
# A tile's runtime is quadratic in its number of members, however short their texts are.
_MEMBERS_PER_BLOCK = 2000
# Takes `seats` (document-to-anchor assignments) and a block size in shingles. Adds each row's
# `block` and the blocks to compare it with (`others`).
_Schedule = Callable[[DataFrame, int], DataFrame]


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and, optionally, `n_links`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `threshold`, taken to four decimals and compared exactly. Each connected component is
    identified by its lowest id. `block_shingles` bounds task memory without affecting the result.
    `count_links` processes every tile, which takes time quadratic in the number of distinct near
    duplicates in a cluster.

    A text shorter than `width` words has one shingle, and long texts are never truncated. Null or
    blank texts have no shingles and no links. Rows without an id are dropped, and duplicate rows
    count once. Empty input returns no rows.
    """
    similarity = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_docs_with_id(docs)
    with workspace(docs.sparkSession) as materialize:
        signatures = materialize(_build_signatures(texts, width, similarity))
        members = materialize(_group_identical_sets(signatures))
        leaders = members.where("doc_id = leader AND n_shingles > 0")
        prefixes = signatures.join(leaders, "doc_id", "left_semi")
        assignments = materialize(_assign_anchors(prefixes, similarity, materialize))
        bitmaps = signatures.select("doc_id", "bitmap")

        def run_search_pass(
            pass_assignments: DataFrame, schedule: _Schedule
        ) -> DataFrame:
            def build_tiles(
                payload: DataFrame, tile_assignments: DataFrame
            ) -> DataFrame:
                scheduled = schedule(
                    tile_assignments.join(leaders, "doc_id"), block_shingles
                )
                return _replicate_to_tiles(
                    possibly_among(payload, tile_assignments, "doc_id"), scheduled
                )

            candidates = materialize(
                _filter_candidates(build_tiles(bitmaps, pass_assignments), similarity)
            )
            return materialize(
                _searched(build_tiles(texts, candidates), width, similarity)
            )

        unresolved = assignments.withColumn("settled", F.lit(False))
        forests = run_search_pass(
            unresolved, _schedule_unresolved if count_links else _schedule_ring
        )
        components = materialize(_merge_forests(forests))
        multi_block = materialize(
            _filter_multi_block_groups(
                assignments.join(leaders, "doc_id"), block_shingles
            )
        )
        if not (count_links or multi_block.isEmpty()):
            extra_forests = run_search_pass(
                materialize(_with_resolved_flag(multi_block, components, materialize)),
                _schedule_unresolved,
            )
            components = materialize(_merge_forests(forests.union(extra_forests)))
        return stage(
            skew_join(members, components, ["leader"], ["doc_id"], "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, leader) AS component_id",
                *["copies - 1 + zeroifnull(links) AS n_links"] * count_links,
            )
        )


def _build_signatures(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Compute each shingle set's size, digest, bitmap and the `prefix` used for prefix filtering."""
    levels = texts.sparkSession.sparkContext.broadcast(frequency_levels(texts, width))
    numerator, denominator = (1 - similarity).as_integer_ratio()

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            shingle_sets = Shingles(rows["text"], width).ordered_sets(levels.value)
            prefixes = [
                tokens[: len(tokens) * numerator // denominator + 1]
                for tokens in shingle_sets
            ]
            offsets = lengths_to_offsets([len(prefix) for prefix in prefixes]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": [len(tokens) for tokens in shingle_sets],
                    "digest": [xxh3_128_digest(tokens) for tokens in shingle_sets],
                    "bitmap": [
                        parity_bitmap(tokens, similarity) for tokens in shingle_sets
                    ],
                    "prefix": pa.ListArray.from_arrays(
                        offsets, np.concatenate(prefixes).view("i8")
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bitmap binary, prefix array<bigint>"
    return texts.mapInArrow(make_portable(compute_signatures), schema)


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return each document's `leader` (lowest id with the same set) and group size (`copies`)."""
    aggregates = {"leader": F.min("doc_id"), "copies": F.count("*")}
    documents = signatures.select("doc_id", "n_shingles", "digest").distinct()
    return with_group_aggregates(
        documents, ["digest"], aggregates, spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, leader, doc_id) AS leader",
        "if(n_shingles > 0, copies, 1) AS copies",
    )


def _assign_anchors(
    prefixes: DataFrame, similarity: Fraction, materialize: Stage
) -> DataFrame:
    """Return all (`anchor`, `doc_id`) assignments. Two similar sets share at least one anchor."""
    # The smaller of two similar sets has a shared shingle within an even shorter prefix.
    numerator, denominator = ((1 - similarity) / (1 + similarity)).as_integer_ratio()
    postings = prefixes.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).select(
        "token",
        "doc_id",
        F.expr(f"position <= n_shingles * {numerator} DIV {denominator}").alias(
            "early"
        ),
    )
    aggregates = {
        "anchor": F.min("doc_id"),
        "last": F.max("doc_id"),
        "opens": F.bool_or("early"),
    }

    def filter_shared_tokens(token_stats: DataFrame) -> DataFrame:
        return materialize(token_stats.where("opens AND anchor < last"))

    anchored_postings = with_group_aggregates(
        postings, ["token"], aggregates, ["doc_id"], filter_shared_tokens
    )
    return anchored_postings.select("anchor", "doc_id").distinct()


def _num_blocks(block_size: int, condition: str = "true") -> Column:
    """Count the blocks needed for rows matching `condition`, given the shingle and member limits."""
    weight = F.greatest("n_shingles", F.lit(block_size // _MEMBERS_PER_BLOCK))
    return F.ceil(F.sum(F.when(F.expr(condition), weight).otherwise(0)) / block_size)


def _schedule_ring(seats: DataFrame, block_size: int) -> DataFrame:
    """Pair adjacent blocks of each anchor group in a ring.

    A single block is paired with itself, which covers all pairs in its group.
    """
    adjacent_expr = (
        "array_distinct(array(pmod(block - 1, blocks), pmod(block + 1, blocks)))"
    )
    return (
        with_group_aggregates(
            seats, ["anchor"], {"blocks": _num_blocks(block_size)}, ["doc_id"]
        )
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("others", F.expr(adjacent_expr))
    )


def _schedule_unresolved(seats: DataFrame, block_size: int) -> DataFrame:
    """Schedule every block pair with an unresolved block. Unresolved blocks are numbered first."""
    block_counts = {
        "open": _num_blocks(block_size, "NOT settled"),
        "closed": _num_blocks(block_size, "settled"),
    }
    block_expr = "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    return (
        with_group_aggregates(
            seats, ["anchor"], block_counts, ["doc_id"], lambda df: df.where("open > 0")
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn("others", F.expr("sequence(0, open + if(settled, 0, closed) - 1)"))
    )


def _filter_multi_block_groups(seats: DataFrame, block_size: int) -> DataFrame:
    """Return the assignments of anchor groups that need more than one block."""
    with_counts = with_group_aggregates(
        seats, ["anchor"], {"blocks": _num_blocks(block_size)}, ["doc_id"]
    )
    return with_counts.where("blocks > 1").select("anchor", "doc_id")


def _with_resolved_flag(
    seats: DataFrame, components: DataFrame, materialize: Stage
) -> DataFrame:
    """Flag documents in their anchor group's largest component so far as `settled`."""
    doc_components = components.selectExpr("leader AS doc_id", "component_id")
    assignments = materialize(seats.join(doc_components, "doc_id", "left"))
    sizes = assignments.dropna().groupBy("anchor", "component_id").count()
    largest = sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    return skew_join(assignments, largest, ["anchor"], ["doc_id"], "left").selectExpr(
        "anchor", "doc_id", "(component_id = largest.component_id) IS TRUE AS settled"
    )


def _replicate_to_tiles(payload: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate a document's `payload` to each tile (`anchor`, `low`, `high`) containing its block."""
    assignment = F.struct("anchor", "block", "others", "settled")
    by_document = seats.groupBy("doc_id", "n_shingles", "copies").agg(
        F.sort_array(F.collect_list(assignment)).alias("seats")
    )
    return (
        payload.join(by_document, "doc_id")
        .select("*", F.posexplode("seats").alias("rank", "seat"))
        .withColumn("other", F.explode("seat.others"))
        .selectExpr(
            "seat.anchor",
            "least(seat.block, other) AS low",
            "greatest(seat.block, other) AS high",
            "slice(seats.anchor, 1, rank) AS lower_anchors",
            *("seat.block", "seat.settled", "n_shingles", "copies", *payload.columns),
        )
    )


def _filter_candidates(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    def filter_tile(rows: pa.Table) -> pa.Table:
        return Tile(rows).plausible(similarity)

    # Bitmaps are small but CPU-intensive, so AQE would coalesce them into long-running tasks.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_tile = tiles.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    candidates = by_tile.applyInArrow(
        make_portable(filter_tile), "anchor bigint, doc_id bigint, settled boolean"
    )
    return candidates.distinct()


def _searched(tiles: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    def build_forest(rows: pa.Table) -> pa.Table:
        return Tile(rows).forest(width, similarity)

    by_tile = tiles.groupBy(*_TILE_KEYS)
    return by_tile.applyInArrow(
        make_portable(build_forest), "leader bigint, root bigint, links bigint"
    )


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Return the total `links` and the `component_id` for each linked `leader`."""
    components = connected_components(forests.selectExpr("root AS a", "leader AS b"))
    component_ids = with_group_aggregates(
        components, ["component"], {"component_id": F.min("node")}, ["node"]
    )
    link_counts = forests.groupBy("leader").agg(F.sum("links").alias("links"))
    return link_counts.join(
        component_ids.selectExpr("node AS leader", "component_id"), "leader"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row of each group from `group_near_duplicates`, with all its columns."""
    return only(
        docs,
        group_near_duplicates(docs, width, threshold).where("doc_id = component_id"),
    )


def find_near_copies(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents, by default at 0.9 Jaccard similarity on 3-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), width, threshold
    )
