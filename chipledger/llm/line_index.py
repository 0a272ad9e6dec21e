"""An LSM-tree index of all line hashes seen so far, stored as levels of sorted runs.

A *run* is a Parquet table that is bucketed and sorted by hash. Each batch is deduplicated by hash
and sort-merge anti-joined with every run, and the remaining hashes become a new run on level 0. A
full level is compacted into one run on the next (O'Neil et al., "The Log-Structured Merge-Tree",
1996). After n batches there are about log n runs, and each hash is rewritten about log n times.

All runs use the same bucketing, so only the incoming hashes are shuffled, never the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from chipledger.operators.grouping import union_all
from chipledger.sources.catalog import publish_buckets
from chipledger.sources.snapshots import Snapshot
from chipledger.sources.tables import Table, columns

_RUN_SCHEMA = columns(line_hash=BinaryType(), doc_id=LongType())


@dataclass(frozen=True)
class LineIndex:
    """One version of the index. Each `line_hash` is in one run, with the `doc_id` that owns it."""

    state: Snapshot

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int | None = None,
        runs_per_level: int = 2,
    ) -> LineIndex:
        """Open the index in `folder`, or create a new one in the shared folder.

        `buckets` and `runs_per_level` are fixed at creation. By default a run has one bucket per
        shuffle partition.
        """
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        state = Snapshot.open(spark, folder).publish()
        if "levels" not in state.progress:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout = {
                "buckets": buckets,
                "runs_per_level": runs_per_level,
                "levels": [0],
            }
            state = state.commit(progress=layout)
        return cls(state)

    @property
    def levels(self) -> list[int]:
        """The number of runs on each level, starting at level 0."""
        return list(self.state.progress["levels"])

    def runs(self, level: int) -> list[DataFrame]:
        """Return the runs of one level as bucketed tables registered in the Spark catalog."""
        runs = []
        for slot in range(self.levels[level]):
            table = self._run(level, slot)
            name = f"{self.state.manifest.namespace}.{table.name}"
            [folder] = self.state.folders_of(table)
            runs.append(
                publish_buckets(
                    self.state.spark, name, _RUN_SCHEMA, folder, *table.buckets
                )
            )
        return runs

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each `line_hash` in `lines` that is not yet indexed, with its lowest `doc_id`."""
        hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        for level in reversed(range(len(self.levels))):
            for run in self.runs(level):
                hashes = hashes.join(
                    run.select("line_hash").hint("merge"), "line_hash", "anti"
                )
        return hashes

    def add(self, batch_id: str | int, lines: DataFrame) -> tuple[LineIndex, DataFrame]:
        """Commit the `unseen` hashes of a batch as a run; return the new index and that run.

        This is idempotent: replaying a batch changes nothing and returns its original run.
        """
        index, batch_key = self, f"batch {batch_id}"
        if batch_key not in self.state.progress:
            index = self._compacted()
            next_slot, *higher_levels = index.levels
            progress = {
                "levels": [next_slot + 1, *higher_levels],
                batch_key: index.state.version + 1,
            }
            run = {index._run(0, next_slot): index.unseen(lines)}
            index = LineIndex(index.state.commit(run, progress=progress))
        state = index.state
        index_at_commit = LineIndex(
            Snapshot.open(state.spark, state.root, state.progress[batch_key])
        )
        return index, index_at_commit.state.read(
            index_at_commit._run(0, index_at_commit.levels[0] - 1)
        )

    def _compacted(self, level: int = 0) -> LineIndex:
        """Compact a full level into one run on the next level, cascading as needed."""
        levels = self.levels
        if levels[level] < self.state.progress["runs_per_level"]:
            return self
        slot = levels[level + 1] if level + 1 < len(levels) else 0
        levels[level : level + 2] = 0, slot + 1
        merged = {self._run(level + 1, slot): union_all(self.runs(level))}
        state = self.state.commit(merged, progress={"levels": levels})
        return LineIndex(state)._compacted(level + 1)

    def _run(self, level: int, slot: int) -> Table:
        bucket_spec = ("line_hash", self.state.progress["buckets"])
        return Table(f"line_run_{level}_{slot}", _RUN_SCHEMA, buckets=bucket_spec)
