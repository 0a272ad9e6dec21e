"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chipledger.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="chipledger-")
        )
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the qualified output path: `target`, or a new scratch path for a dry run."""
    return files.qualify_path(
        spark, target or f"{get_scratch_folder(spark)}/output-{uuid4().hex}"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows, preserving their partitioning and sort order."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a temporary Parquet table.

    This costs more than `checkpoint_rows`, but gives later steps column pruning and accurate size
    statistics. Iterative jobs rely on this, as estimation errors would compound on each iteration.
    """
    spark = rows.sparkSession
    return _materialize(
        rows, files.create_temporary_folder(spark, get_scratch_folder(spark))
    )


def stage_and_measure(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Stage the rows and compute `aggregate` as an observed metric, avoiding an extra Spark job."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, aggregate.alias("measure")))
    return staged_df, observation.get["measure"]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function whose tables are deleted on context exit, not application exit.

    Any data needed afterwards must be written or staged elsewhere before the context exits.
    """
    with files.temporary_folder(spark, get_scratch_folder(spark)) as folder:
        yield lambda rows: _materialize(rows, folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _cleanup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if was_disabled:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows under `folder`, delete their shuffle files immediately, and read them back."""
    path = f"{folder}/rows-{uuid4().hex}"
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
