"""Connected components by iterative graph contraction.

Each pass runs union-find on every block of edges and labels each local component with its *root*,
the node with the lowest pseudo-random priority. A node that appears in several blocks connects
their roots, and those edges form the much smaller graph of the next pass. Blocks are ranges of
edges rather than nodes, so a high-degree node is spread across many blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.grouping import skew_join
from chipledger.operators.tasks import make_portable
from chipledger.sources.scratch import stage, workspace


def connected_components(
    edges: DataFrame, rows_per_block: int = 1_000_000
) -> DataFrame:
    """Label each `node` of the bigint edges `(a, b)` with a representative of its `component`.

    A task holds `rows_per_block` edges at a time. The block size doesn't affect the result.
    """
    with workspace(edges.sparkSession) as materialize:
        edges = materialize(edges.select("a", "b"))
        mappings = []
        while not mappings or not edges.isEmpty():
            roots = materialize(_find_local_roots(edges, rows_per_block))
            mappings.append(roots.where("root = component").select("node", "component"))
            edges = roots.where("root != component").selectExpr(
                "component AS a", "root AS b"
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = skew_join(
                mapping, final_labels, ["component"], ["node"], "left"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return stage(labels)


def _find_local_roots(edges: DataFrame, rows_per_block: int) -> DataFrame:
    """Return each block-local `root` of a `node`, and the lowest-priority one as `component`."""
    sorted_edges = (
        edges.distinct()
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .select(
            "a",
            "b",
            F.xxhash64("a").alias("a_priority"),
            F.xxhash64("b").alias("b_priority"),
        )
    )
    merge = make_portable(partial(_merge_blocks, rows_per_block=rows_per_block))
    # A node has one row per block here. The hash of a bigint is one-to-one, so there are no ties.
    min_root = F.min_by("root", F.xxhash64("root")).over(Window.partitionBy("node"))
    roots = (
        sorted_edges.mapInArrow(merge, "node bigint, root bigint")
        .repartition("node")
        .distinct()
    )
    return roots.withColumn("component", min_root)


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*buffer.to_batches(), batch] if buffer else [batch]
        )
        while len(buffer) >= rows_per_block:
            yield _union_find_block(buffer[:rows_per_block])
            buffer = buffer[rows_per_block:]
    if buffer:
        yield _union_find_block(buffer)


def _union_find_block(block: pa.Table) -> pa.RecordBatch:
    """Find each node's root by linking roots to lower-priority ones until no edge connects two."""
    a, b, a_priority, b_priority = (column.to_numpy() for column in block.columns)
    priorities = np.concatenate([a_priority, b_priority])
    _, first_seen, endpoints = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_seen]
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
