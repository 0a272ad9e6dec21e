"""Build the partial conversation trie for one *shard*, a bounded range of the sorted segments.

Only nodes on a shard's first and last segment can have members or descendants in other shards.
These *upper* nodes get partial aggregates, plus their prefix digest as a merge key. All other
nodes are final. A segment that may have a continuation fills its shard, so it always comes last.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

from chipledger.llm.double_array import ROOT, DoubleArray

# Bit flags for `sides`, marking which of a shard's two boundary paths an upper node is on.
FIRST_SIDE, LAST_SIDE = 1, 2

_INT_COLUMNS = (
    *(
        "shard",
        "leg",
        "state",
        "parent",
        "depth",
        "tokens",
        "conv_id",
        "parent_conv_id",
    ),
    *("sides", "runner", "n_convs", "n_children", "n_leaves", "saved_tokens"),
)
PART_SCHEMA = pa.schema(
    dict.fromkeys(_INT_COLUMNS, pa.int64())
    | {
        "prefix": pa.binary(),
        "parent_prefix": pa.binary(),
        "conv_ids": pa.list_(pa.int64()),
    }
)


class ConversationSegment(NamedTuple):
    """Consecutive turns of a conversation, with `leg` as the segment index.

    In a long conversation, the `origin` and `end` digests identify the segment's first and last node.
    """

    conv_id: int
    leg: int
    origin: bytes | None
    end: bytes | None
    goes_on: bool | None
    path: list[bytes]
    tokens: list[int]


@dataclass(slots=True)
class _Node:
    """A row of `PART_SCHEMA`. An upper node's sums exclude itself and its upper children.

    A shard is keyed by the `conv_id` and index of its first segment. The last node of a full
    segment stores that segment's `conv_id` in `runner`. The root of a continuation segment has no
    members, because they are counted at the end of the previous segment.
    """

    shard: int
    leg: int
    state: int
    parent: int
    depth: int
    tokens: int
    conv_id: int | None
    parent_conv_id: int | None = None
    sides: int = 0
    runner: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    prefix: bytes | None = None
    parent_prefix: bytes | None = None
    conv_ids: list[int] = field(default_factory=list)


def shard_parts(
    batches: Iterator[pa.RecordBatch], full_leg: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted `ConversationSegment` rows into shards and yield each shard's trie nodes.

    Each shard has a single origin and about `full_leg` turns.
    """
    segments = (
        segment
        for batch in batches
        for segment in map(ConversationSegment, *batch.to_pydict().values())
    )
    for _, origin_segments in groupby(segments, key=attrgetter("origin")):
        shard, n_turns = [], 0
        for segment in origin_segments:
            shard.append(segment)
            n_turns += max(len(segment.path), 1)
            if n_turns >= full_leg:
                yield _build_shard_batch(shard, full_leg)
                shard, n_turns = [], 0
        if shard:
            yield _build_shard_batch(shard, full_leg)


def _build_shard_batch(
    shard: list[ConversationSegment], full_leg: int
) -> pa.RecordBatch:
    turn_ids = {}
    paths = [
        [turn_ids.setdefault(turn, len(turn_ids)) for turn in segment.path]
        for segment in shard
    ]
    trie = DoubleArray(paths)
    nodes = _collect_nodes(trie, shard, paths, root_depth=shard[0].leg * full_leg)
    for side, boundary_idx in ((FIRST_SIDE, 0), (LAST_SIDE, -1)):
        path_nodes = [nodes[state] for state in trie.walk(paths[boundary_idx])]
        _mark_upper(path_nodes, shard[boundary_idx], side)
        if len(paths[boundary_idx]) == full_leg:
            path_nodes[-1].prefix, path_nodes[-1].runner = (
                shard[boundary_idx].end,
                shard[boundary_idx].conv_id,
            )
    for node in reversed(nodes.values()):
        if not node.sides:
            _finalize_node(node, nodes[node.parent])
    if shard[0].leg:
        nodes[ROOT].conv_id, nodes[ROOT].n_convs = None, 0
    columns = {
        name: [getattr(node, name) for node in nodes.values()]
        for name in PART_SCHEMA.names
    }
    return pa.record_batch(columns, schema=PART_SCHEMA)


def _collect_nodes(
    trie: DoubleArray,
    shard: list[ConversationSegment],
    paths: list[list[int]],
    root_depth: int,
) -> dict[int, _Node]:
    """Return the nodes keyed by trie state, parents first, with their members recorded."""
    nodes = {}
    shard_key = (shard[0].conv_id, shard[0].leg)
    for segment, path in zip(shard, paths):
        for depth, (state, n_tokens) in enumerate(
            zip(trie.walk(path), [0, *segment.tokens]), root_depth
        ):
            if state not in nodes:
                nodes[state] = _Node(
                    *shard_key,
                    state,
                    trie.check[state],
                    depth,
                    n_tokens,
                    segment.conv_id
                )
            node = nodes[state]
            node.conv_id = min(node.conv_id, segment.conv_id)
            node.n_convs += 1
        if not segment.goes_on:
            node.conv_ids.append(segment.conv_id)
    return nodes


def _mark_upper(
    path_nodes: list[_Node], segment: ConversationSegment, side: int
) -> None:
    path_nodes[0].prefix = segment.origin or b""
    for (parent, node), turn in zip(pairwise(path_nodes), segment.path):
        node.parent_prefix = parent.prefix
        node.prefix = blake2b(parent.prefix + turn, digest_size=16).digest()
    for node in path_nodes:
        node.sides |= side


def _finalize_node(node: _Node, parent: _Node) -> None:
    """Finalize a node and add its totals to its parent. Its children must already be final."""
    node.parent_conv_id = parent.conv_id
    node.n_leaves += node.n_children == 0
    node.saved_tokens += (node.n_convs - 1) * node.tokens
    parent.n_children += 1
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
