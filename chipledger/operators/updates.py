"""Merge a change feed of single-column updates into a table.

A feed row has an `op`, a `change_id` for ordering, the target row's key and the new value.
The feed is reduced to one *patch* per key before the join, so duplicates, row order and key skew
make no difference. Each row records which change set each of its values, so a late-arriving change
never overwrites a newer one, regardless of which job applies it or what id the row has.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.rules import Rule, first_violated_rule


class Assignment(NamedTuple):
    """Feed rows with this `op` set `column` to the value of their `source` column."""

    op: str
    column: str
    source: str


def patch_of(column: str) -> str:
    """Return the patch column name for `column`: its latest `(change_id, value)`, or null."""
    return f"{column}_patch"


def set_by(column: str) -> str:
    """Return the name of the column holding the `change_id` that last set `column`, if any."""
    return f"{column}_set_by"


@dataclass(frozen=True)
class KeyedUpdate:
    """The `assignments` that a feed applies to rows whose `id` matches its `key` column."""

    key: str
    assignments: Sequence[Assignment]
    rules: Sequence[Rule]
    as_of: date | None = None

    @property
    def columns(self) -> list[str]:
        """The columns that can be updated."""
        return list(dict.fromkeys(assignment.column for assignment in self.assignments))

    @property
    def ops(self) -> list[str]:
        """The feed operations that update a column."""
        return [assignment.op for assignment in self.assignments]

    def _by_op(
        self, value_fn: Callable[[Assignment], Column], column: str | None = None
    ) -> Column:
        """Apply `value_fn` to the assignment for a row's `op`, optionally limited to `column`."""
        op = F.col("op")
        matching = [
            assignment
            for assignment in self.assignments
            if column in (None, assignment.column)
        ]
        return F.coalesce(
            *(
                F.when(op == assignment.op, value_fn(assignment))
                for assignment in matching
            )
        )

    def _first_broken(self, assignment: Assignment) -> Column:
        rules = [
            rule
            for rule in self.rules
            if rule.column == assignment.column and rule.on_update
        ]
        return first_violated_rule(
            [replace(rule, column=assignment.source) for rule in rules], self.as_of
        )

    def _proposals(self, changes: DataFrame) -> DataFrame:
        """Return the feed's updates, each with the first `rule` it violates, if any."""
        updates = changes.where(F.col("op").isin(self.ops) & F.isnotnull(self.key))
        return updates.withColumn("rule", self._by_op(self._first_broken))

    def accepted(self, changes: DataFrame) -> DataFrame:
        """Return the updates that pass validation."""
        return self._proposals(changes).where("rule IS NULL").drop("rule")

    def verdicts(self, changes: DataFrame) -> DataFrame:
        """Return each update's `id`, `column_name`, `change_id`, and any `rule` and `bad_value`."""
        value_str = self._by_op(
            lambda assignment: F.col(assignment.source).cast("string")
        )
        return self._proposals(changes).select(
            F.col(self.key).alias("id"),
            self._by_op(lambda assignment: F.lit(assignment.column)).alias(
                "column_name"
            ),
            "change_id",
            "rule",
            F.when(F.isnotnull("rule"), value_str).alias("bad_value"),
        )

    def refused(self, changes: DataFrame) -> DataFrame:
        """Return the deduplicated `verdicts` of the updates that fail validation."""
        return self.verdicts(changes).where("rule IS NOT NULL").distinct()

    def change_to(self, column: str) -> Column:
        """Return a feed row's `(change_id, value)` if it sets `column`. The maximum is applied."""
        return self._by_op(
            lambda assignment: F.expr(f"(change_id, `{assignment.source}` AS value)"),
            column,
        )

    def patches(self, changes: DataFrame) -> DataFrame:
        """Return one row per `id` with the latest accepted change to each column."""
        latest_changes = [
            F.max(self.change_to(name)).alias(patch_of(name)) for name in self.columns
        ]
        return (
            self.accepted(changes)
            .groupBy(F.col(self.key).alias("id"))
            .agg(*latest_changes)
        )

    def merge(
        self, rows: DataFrame, patches: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows to their patches and apply the changes that are newer than `set_by`.

        `applied` indicates whether there was such a change, and `changed` whether a value differs.
        With a left join, rows without a patch are kept too.
        """
        merged, applied, changed = {}, [], []
        for name in self.columns:
            patch = F.col(patch_of(name))
            last_change_id = F.col(set_by(name))
            is_newer = patch.isNotNull() & (
                last_change_id.isNull() | (patch["change_id"] > last_change_id)
            )
            merged[name] = F.when(is_newer, patch["value"]).otherwise(F.col(name))
            merged[set_by(name)] = F.greatest(patch["change_id"], last_change_id)
            applied.append(is_newer)
            changed.append(is_newer & ~patch["value"].eqNullSafe(F.col(name)))
        flags = {
            "applied": reduce(operator.or_, applied),
            "changed": reduce(operator.or_, changed),
        }
        patched = rows.join(patches, "id", how).withColumns(merged | flags)
        return patched.drop(*map(patch_of, self.columns))
