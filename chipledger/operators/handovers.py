"""Track id transfers between rows as rekey and delete requests are applied in order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.claims import decide_in_order
from chipledger.operators.grouping import with_group_aggregates
from chipledger.operators.id_sets import IdSet
from chipledger.operators.ordering import SortedGroups
from chipledger.sources.scratch import stage


@dataclass(frozen=True)
class IdTransfers:
    """The id changes made by granted requests. A `row` is identified by its stored id.

    `events` records each `request` in which a row releases an `id` or acquires one (`arrives`).
    `destinations` maps each such `old_id` to the final id, `new_id`, of the first row to release or
    acquire it, or to null if that row was deleted. Foreign keys to the id follow that row. For a
    stored id this is the stored row itself, so one mapping serves both parents and children.
    """

    events: DataFrame
    destinations: DataFrame

    @classmethod
    def decide(cls, stored: DataFrame, requests: DataFrame) -> IdTransfers:
        """Apply each request (`request`, `old_id`, `new_id`) once; a null `new_id` is a delete.

        A request is granted if, at that point, the old id is in use and the new one is free.
        """
        claims = (
            requests.unpivot("request", ["old_id", "new_id"], "side", "resource")
            .where("resource IS NOT NULL")
            .selectExpr("request", "resource", "side = 'old_id' AS release")
        )
        decisions = decide_in_order(
            claims, stored.selectExpr("id AS resource", "id AS holder")
        )
        events = stage(
            claims.join(decisions.where("granted"), "request").selectExpr(
                "request", "resource AS id", "holder AS row", "NOT release AS arrives"
            )
        )
        final_id = F.expr("max_by(if(arrives, id, NULL), (request, arrives))")
        destinations = (
            with_group_aggregates(
                events, ["row"], {"new_id": final_id}, spread_by=["request"]
            )
            .groupBy(F.col("id").alias("old_id"))
            .agg(F.min_by("new_id", "request").alias("new_id"))
        )
        return cls(events, stage(destinations))

    def to_stored_ids(self, df: DataFrame, column: str, order_col: str) -> DataFrame:
        """Replace the id in `column` with the stored id of its holder just before `order_col`.

        Released ids become null, and ids that no row has acquired yet are unchanged. Only rows
        that reference an id transferred at some point are sorted and deduplicated.
        """
        transferred = IdSet.of(self.destinations.select("old_id"))
        affected = (
            transferred.inside(df, column)
            .distinct()
            .withColumn("_handed_over", F.lit(True))
        )
        holder = "struct(if(arrives, row, NULL) AS row)"
        holders = self.events.selectExpr("id", "request", holder).toDF(
            column, order_col, "_new"
        )
        timeline = affected.unionByName(holders, allowMissingColumns=True)
        remapped = (
            SortedGroups.of(timeline, [column], [order_col, "_new"])
            .with_previous("_occupant", F.col("_new"))
            .where(F.col("_handed_over"))
            .rows()
            .withColumn(
                column, F.expr(f"if(_occupant IS NULL, {column}, _occupant.row)")
            )
        )
        return transferred.outside(df, column).union(remapped.select(df.columns))
