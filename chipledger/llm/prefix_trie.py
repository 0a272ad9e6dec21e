"""Build a trie of conversation turns to measure what prefix sharing would save in training.

Each conversation becomes a path of 128-bit turn digests, so no text is shuffled, and very long
paths are split into *segments*, indexed by the `leg` column. Segments are sorted and split into
shards of bounded size, which spreads a common prefix, a heavily duplicated conversation or a very
long one across many tasks. Each shard is loaded into a double-array trie and traversed. Upper
nodes, which shards may share, are limited to two segments per shard and are merged by aggregation.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chipledger.llm.corpus import CONVERSATIONS, null_to_empty
from chipledger.llm.prefix_shards import (
    FIRST_SIDE,
    LAST_SIDE,
    PART_SCHEMA,
    ConversationSegment,
    shard_parts,
)
from chipledger.operators.grouping import with_group_aggregates
from chipledger.operators.ordering import with_group_row_number
from chipledger.operators.tasks import make_portable
from chipledger.sources.scratch import Stage, stage, workspace
from chipledger.sources.tables import read_table

_NODE_KEYS = ["conv_id", "depth"]
_SHARD_KEYS = ["shard", "leg"]
_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_STAT_COLUMNS = ["parent_conv_id", "n_convs", "n_children", *_SUM_COLUMNS]


class PrefixTrie(NamedTuple):
    """A trie of turn prefixes. A node's *members* are the conversations that start with its prefix.

    `nodes` is keyed by the smallest member `conv_id` and the `depth` (0 for the root). Each row has
    `parent_conv_id`, the member count `n_convs` and `n_children`. `n_leaves` and `saved_tokens`
    cover the node's subtree, including the node itself. `saved_tokens` counts the tokens saved by
    processing every node only once.

    `endings` holds the `conv_ids` of the members that end at a node, as sorted lists of bounded
    size. A node may have several such rows, in which case their id ranges don't overlap.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Callable[[Column], Column] = F.length,
    turns_per_shard: int = 50_000,
) -> PrefixTrie:
    """Build the trie from (`conv_id`, `turn`, `role`, `text`), comparing turns by role and text.

    `conversations` may supply additional `conv_id` values; those with no turns end at the root.
    `tokens` computes a text's length, by default in code points. A task holds one shard at a time,
    with fewer than twice `turns_per_shard` turns. `turns_per_shard` is also the segment length,
    and doesn't affect the resulting nodes.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    first, ties are broken by digest, and a duplicate row counts as another turn. Rows with a null
    `conv_id` are dropped. Empty input produces no nodes, not even the root.
    """
    traverse_shards = make_portable(partial(shard_parts, full_leg=turns_per_shard))
    with workspace(turns.sparkSession) as materialize:
        segments = _split_into_segments(
            materialize(_hash_turns(turns, tokens)),
            conversations,
            turns_per_shard,
            materialize,
        )
        sort_keys = ["origin", "path", "conv_id"]
        sorted_segments = (
            segments.select(*ConversationSegment._fields)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shard_nodes = stage(
            sorted_segments.mapInArrow(traverse_shards, from_arrow_schema(PART_SCHEMA))
        )

    upper_nodes = stage(_with_node_totals(shard_nodes.where("sides > 0")))
    parents = upper_nodes.selectExpr(
        *_SHARD_KEYS, "state AS parent", "smallest AS upper_parent"
    )

    def with_parent(nodes: DataFrame) -> DataFrame:
        joined = nodes.join(parents, [*_SHARD_KEYS, "parent"], "left")
        return joined.withColumn(
            "parent_conv_id", F.coalesce("upper_parent", "parent_conv_id")
        )

    local_nodes = shard_nodes.where("sides = 0")
    nodes = (
        with_parent(local_nodes)
        .select(*_NODE_KEYS, *_STAT_COLUMNS)
        .unionByName(_merge_upper_nodes(with_parent(upper_nodes)))
    )
    endings = local_nodes.select(*_NODE_KEYS, "conv_ids").union(
        upper_nodes.select("smallest", "depth", "conv_ids")
    )
    return PrefixTrie(nodes, endings.where(F.size("conv_ids") > 0))


def _hash_turns(turns: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """Compute each turn's `digest` and `tokens`, plus a unique `row` id to distinguish duplicates."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        F.unhex(digest.substr(1, 32)).alias("digest"),
        F.zeroifnull(tokens(text)).cast("bigint").alias("tokens"),
        F.monotonically_increasing_id().alias("row"),
    )


def _split_into_segments(
    turns: DataFrame,
    conversations: DataFrame | None,
    segment_size: int,
    materialize: Stage,
) -> DataFrame:
    """Return one `ConversationSegment` row per `segment_size` turns of each conversation.

    A conversation with no turns gets one empty segment.
    """
    ranked = with_group_row_number(
        turns, "rank", ["conv_id"], ["turn", "digest", "row"]
    )
    step_expr = "struct(rank, digest, tokens) AS step"
    steps = ranked.selectExpr(
        "conv_id", f"(rank - 1) DIV {segment_size:d} AS leg", step_expr
    )
    if conversations is not None:
        placeholders = conversations.where("conv_id IS NOT NULL").selectExpr(
            "conv_id", "0 AS leg"
        )
        steps = steps.unionByName(placeholders, allowMissingColumns=True)
    segments = materialize(
        steps.groupBy("conv_id", "leg")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr("conv_id", "leg", "steps.digest AS path", "steps.tokens AS tokens")
    )

    conv_window = Window.partitionBy("conv_id").orderBy("leg")

    def compute_prefix_digest(frame_end: int) -> Column:
        """XOR a conversation's segment hashes up to `frame_end`. Each includes its segment index."""
        prefix_window = conv_window.rowsBetween(Window.unboundedPreceding, frame_end)
        halves = (
            F.hex(F.bit_xor(half).over(prefix_window)) for half in ("high", "low")
        )
        return F.unhex(F.concat(*(F.lpad(half, 16, "0") for half in halves)))

    is_long = (F.col("leg") > 0) | (F.size("path") == segment_size)
    hash_exprs = ("xxhash64(0, leg, path) AS high", "xxhash64(1, leg, path) AS low")
    hashed = segments.where(is_long).selectExpr("conv_id", "leg", *hash_exprs)
    endpoint_digests = {
        "origin": compute_prefix_digest(-1),
        "end": compute_prefix_digest(0),
    }
    segment_links = hashed.withColumns(
        {**endpoint_digests, "goes_on": F.lead("leg").over(conv_window).isNotNull()}
    )
    linked_segments = segments.where(is_long).join(segment_links, ["conv_id", "leg"])
    return linked_segments.unionByName(
        segments.where(~is_long), allowMissingColumns=True
    )


def _with_node_totals(upper_nodes: DataFrame) -> DataFrame:
    """Add each node's cross-shard aggregates (`smallest`, `members`, `children`) to its rows."""
    edges = upper_nodes.select("parent_prefix", "prefix").dropna().distinct()
    child_counts = edges.groupBy(F.col("parent_prefix").alias("prefix")).count()

    def with_upper_children(nodes: DataFrame) -> DataFrame:
        children = F.col("children") + F.zeroifnull("count")
        return nodes.join(child_counts, "prefix", "left").withColumn(
            "children", children
        )

    aggregates = {
        "smallest": F.min("conv_id"),
        "members": F.sum("n_convs"),
        "children": F.sum("n_children"),
    }
    return with_group_aggregates(
        upper_nodes, ["prefix"], aggregates, ["shard"], with_upper_children
    )


def _merge_upper_nodes(upper_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates into one row per upper node.

    A node's own contribution is counted only in the shard that holds its smallest member.
    """

    def sum_subtree(name: str) -> Column:
        """Sum a column over each node's subtree within its shard.

        A shard's upper nodes form a single path that branches once, into its first and last side.
        """
        shard_sum, side_sum = (
            F.sum(name).over(Window.partitionBy(*keys).orderBy(F.desc("depth")))
            for keys in (_SHARD_KEYS, [*_SHARD_KEYS, "sides"])
        )
        return F.when(F.col("sides") == FIRST_SIDE | LAST_SIDE, shard_sum).otherwise(
            side_sum
        )

    inclusive_sums = {
        "n_leaves": F.expr("n_leaves + if(conv_id = smallest AND children = 0, 1, 0)"),
        "saved_tokens": F.expr(
            "saved_tokens + if(conv_id = smallest, (members - 1) * tokens, 0)"
        ),
    }
    return (
        _propagate_segment_sums(upper_nodes.withColumns(inclusive_sums))
        .withColumns({name: sum_subtree(name) for name in _SUM_COLUMNS})
        .where("n_convs > 0")
        .groupBy("smallest", "depth", "parent_conv_id", "members", "children")
        .agg(*map(F.sum, _SUM_COLUMNS))
        .toDF(*_NODE_KEYS, *_STAT_COLUMNS)
    )


def _propagate_segment_sums(upper_nodes: DataFrame) -> DataFrame:
    """Add each shard's sums to the end nodes of its first conversation's earlier segments."""
    prev_segment_keys = [
        F.col("shard").alias("runner"),
        (F.col("leg") - 1).alias("leg"),
    ]
    aggregates = [F.sum(name).alias(f"later_{name}") for name in _SUM_COLUMNS]
    next_segment_sums = (
        upper_nodes.where("leg > 0").groupBy(*prev_segment_keys).agg(*aggregates)
    )
    suffix_window = Window.partitionBy("runner").orderBy(F.desc("leg"))
    sums = {
        n: F.col(n) + F.zeroifnull(F.sum(f"later_{n}").over(suffix_window))
        for n in _SUM_COLUMNS
    }
    end_nodes = upper_nodes.where("runner IS NOT NULL").join(
        next_segment_sums, ["runner", "leg"], "left"
    )
    return upper_nodes.where("runner IS NULL").union(
        end_nodes.withColumns(sums).select(upper_nodes.columns)
    )


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the SHA-256 of the comma-joined ids that end at each.

    This digest can only be computed sequentially. A node's id lists are hashed one at a time, so
    no task ever holds all the ids of a heavily duplicated conversation in memory.
    """
    digests = (
        trie.endings.repartition(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS, F.get("conv_ids", 0))
        .select(*_NODE_KEYS, F.array_join(F.col("conv_ids").cast("array<string>"), ","))
        .mapInArrow(
            make_portable(_iter_node_digests),
            "conv_id bigint, depth bigint, ends_sha256 string",
        )
    )
    nodes_with_digests = trie.nodes.join(digests, _NODE_KEYS, "left")
    return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _iter_node_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digest_rows() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for (conv_id, depth), node_rows in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for *_, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    digests = iter_digest_rows()
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every turn prefix with its conversation count and the tokens saved by sharing."""
    return describe_nodes(build_prefix_trie(read_table(spark, data_dir, CONVERSATIONS)))
