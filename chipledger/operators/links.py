"""Resolve requests to change a one-to-one link, exactly as if they ran sequentially.

Unlike a claim, a link request doesn't specify what it releases: that is whichever parent the child
has at that point. Uncontended requests, the common case, are resolved by a SQL expression.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.blocks import Block
from chipledger.operators.contests import (
    GRANTED,
    OPEN,
    REFUSED,
    ROWS_PER_BLOCK,
    Contest,
)
from chipledger.operators.grouping import skew_join
from chipledger.sources.scratch import stage

_REQUESTED_PARENT_COLUMNS = ("parent", "parent_children", "parent_first_change")
_CURRENT_PARENT_COLUMNS = ("current", "current_children", "current_first_change")
# The decision for a request when no other request involves its child or either of the two parents.
_UNCONTENDED_DECISION_SQL = f"""CASE
    WHEN greatest(child_requests, parent_mentions, current_mentions) > 1 THEN NULL
    WHEN parent IS NULL OR (`exists` AND parent_children = 0) THEN {GRANTED}
    ELSE {REFUSED}
END"""


def resolve_link_requests(
    requests: DataFrame, links: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Decide if each `request` (a bigint sort key) to link a `child` to a `parent` is `granted`.

    `links` has one row per child with its initial parent, which may be null or shared. A request
    for null or for the current parent is always granted. Any other is granted if its parent
    `exists` and has no child at that point.
    """
    resolver = Contest(
        ["child", "parent"],
        _with_parent_state,
        _resolve_block,
        _apply_granted_links,
        rows_per_block,
    )
    return resolver.settle(requests, links).select("request", "granted")


def _apply_granted_links(granted: DataFrame, links: DataFrame) -> DataFrame:
    """Upsert the `parent` from the latest granted request for each `child` into `links`."""
    updates = granted.groupBy("child").agg(
        F.max_by("parent", "request").alias("parent")
    )
    return links.join(updates, "child", "left_anti").unionByName(updates)


def _with_parent_state(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Add the child's first request and the state of its current and requested parents.

    A parent's state is its child count and the first request that could change that count: one
    from a current child or, if it has no children, any request that targets it.
    """
    child_stats = requests.groupBy("child").agg(
        F.min("request").alias("child_first"), F.count("*").alias("child_requests")
    )
    children = links.join(child_stats, "child", "left")
    first_change = (
        "if(sum(held) > 0, min(request) FILTER (WHERE held = 1), min(request))"
    )
    parents = stage(
        children.selectExpr("parent", "1 AS held", "child_first AS request")
        .union(requests.selectExpr("parent", "0", "request"))
        .where("parent IS NOT NULL")
        .groupBy("parent")
        .agg(F.sum("held"), F.expr(first_change), F.count("request").alias("mentions"))
        .where("mentions > 0")
        .toDF(*_REQUESTED_PARENT_COLUMNS, "parent_mentions")
    )
    requesters = children.where("child_first IS NOT NULL").withColumnRenamed(
        "parent", "current"
    )
    current_parents = parents.toDF(*_CURRENT_PARENT_COLUMNS, "current_mentions")
    current_state = skew_join(
        requesters, current_parents, ["current"], ["child"], "left"
    )
    requested_state = stage(
        skew_join(requests, parents, ["parent"], ["request"], "left")
    )
    decision = F.expr(_UNCONTENDED_DECISION_SQL).alias("verdict")
    return skew_join(requested_state, current_state, ["child"], ["request"]).select(
        "group",
        "request",
        "child",
        "child_first",
        "exists",
        *_REQUESTED_PARENT_COLUMNS,
        *_CURRENT_PARENT_COLUMNS,
        decision,
    )


def _resolve_block(block: Block) -> Iterator[tuple[int, int, None, int]]:
    """Resolve one block's requests in order. Those that depend on state outside it stay `OPEN`."""
    first_request = block.rows[0][0]
    links, child_counts = {}, {}
    for _, child, child_first, _, *parent_state in block.rows:
        if child_first >= first_request:
            links[child] = parent_state[3]
        for parent, count, first_change in (parent_state[:3], parent_state[3:]):
            if first_change is None or first_change >= first_request:
                child_counts[parent] = count

    unknown = object()
    for request, child, _, exists, requested, *_ in block.rows:
        current, child_counts[None] = links.get(child, unknown), 0
        if current == requested:
            decision = GRANTED
        elif requested is not None and (not exists or child_counts.get(requested)):
            decision = REFUSED
        elif current in child_counts and requested in child_counts:
            decision, links[child] = GRANTED, requested
            child_counts[current] -= 1
            child_counts[requested] += 1
        else:
            decision = OPEN
            links.pop(child, None)
            child_counts.pop(current, None)
            child_counts.pop(requested, None)
        yield request, decision, None, 1
