"""Exactly-once micro-batch commits, and keyed tables that support incremental upserts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.grouping import top_n_per_group
from chipledger.schema import BIGINT
from chipledger.sources.scratch import stage
from chipledger.sources.snapshots import MAX_WRITES_BEFORE_COMPACTION, Snapshot
from chipledger.sources.tables import Table, read_keyed, read_verified


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: rows are upserted by appending newer versions with the same `keys`.

    Each micro-batch writes only the rows it changes. Reads shuffle only these deltas, not the
    larger base write, and all writes are periodically compacted into one.
    """

    table: Table
    keys: Sequence[str]

    @property
    def _stored(self) -> Table:
        return self.table.extended(written_in=BIGINT)

    def _by_key(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe semi or anti join on the key columns."""
        join_key = F.struct(*self.keys)
        return left.join(
            right.select(join_key.alias("key")), join_key == F.col("key"), how
        )

    def read(self, state: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        base = state.read(self.table, writes=slice(1))
        if len(state.folders_of(self.table)) <= 1:
            return base
        deltas = state.read(self._stored, writes=slice(1, None))
        latest = top_n_per_group(
            deltas, self.keys, [F.desc("written_in")], 1, "recency"
        )
        return self._by_key(base, deltas, "left_anti").union(
            latest.select(self.table.columns)
        )

    def upsert(self, state: Snapshot, df: DataFrame) -> dict[Table, DataFrame]:
        """Return the rows to append to upsert `df`, which must have at most one row per key."""
        return {
            self._stored: df.withColumn(
                "written_in", F.lit(state.version + 1).cast(BIGINT)
            )
        }

    def merge(
        self,
        state: Snapshot,
        df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> dict[Table, DataFrame]:
        """Return the rows to append to aggregate `df` into the table. Keys in `df` may repeat.

        `agg_funcs` maps every non-key column to an aggregate function such as `sum` or `max`.
        """

        def aggregate_by_key(input_df: DataFrame) -> DataFrame:
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ]
            return input_df.groupBy(*self.keys).agg(*agg_exprs)

        updates_df = aggregate_by_key(df)
        if not state.folders_of(self.table):
            return self.upsert(state, updates_df)
        updates_df = stage(updates_df)
        matched_df = self._by_key(self.read(state), updates_df, "left_semi")
        return self.upsert(state, aggregate_by_key(matched_df.unionByName(updates_df)))

    def compact_if_due(self, state: Snapshot) -> Snapshot:
        """Compact the table into one write once it exceeds `MAX_WRITES_BEFORE_COMPACTION`."""
        if len(state.folders_of(self.table)) <= MAX_WRITES_BEFORE_COMPACTION:
            return state
        return state.commit(replace=self.upsert(state, self.read(state)))


def read_static_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the current static side of a stream-static join, including any layout keys."""
    read_verified(spark, data_dir, table)
    return read_keyed(spark, data_dir, table)[0]


def process_available_batches(
    state: Snapshot,
    sink: KeyedTable,
    stream: DataFrame,
    build_appends: (
        Callable[[Snapshot, DataFrame], Mapping[Table, DataFrame]] | None
    ) = None,
) -> DataFrame:
    """Process all available data in the stream and return the updated `sink` table.

    `build_appends` maps the current state and a micro-batch to the rows to append to each table.
    By default the batch is upserted unchanged, which suits a streaming aggregate.

    Spark replays a batch if it stopped before checkpointing that batch's completion. The batch id
    is committed with the rows, so a replay is detected and writes nothing.
    """
    spark = state.spark
    root = state.root
    name = sink.table.name
    progress_key, build_appends = f"stream {name}", build_appends or sink.upsert

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.open(batch_df.sparkSession, root)
        if batch_id <= snapshot.progress.get(progress_key, -1):
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        sink.compact_if_due(
            snapshot.commit(
                append=build_appends(snapshot, batch_df),
                progress={progress_key: batch_id},
            )
        )

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sink.read(Snapshot.open(spark, root))
