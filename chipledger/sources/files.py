"""Helpers for paths and small metadata files on any file system Spark is configured to use."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def exclude_paths(
    spark: SparkSession, paths: Sequence[str], others: Sequence[str]
) -> list[str]:
    """Return the fewest paths that cover the data under `paths`, excluding anything under `others`.

    Only ancestor folders of `others` are listed. The file system is not modified.
    """

    def get_ancestors(path: str) -> list[str]:
        return [path[:end] for end, character in enumerate(path) if character == "/"]

    excluded = set(others)
    folders_to_list = {parent for path in others for parent in get_ancestors(path)}

    def expand_path(path: str) -> list[str]:
        if path in excluded or path not in folders_to_list:
            return [] if path in excluded else [path]
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        names = sorted(
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )
        return [
            retained
            for name in names
            if name[0] not in "._"
            for retained in expand_path(f"{path}/{name}")
        ]

    return [
        retained
        for path in paths
        if excluded.isdisjoint(get_ancestors(path))
        for retained in expand_path(path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising FileExistsError rather than overwriting."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named folder under `parent` that is deleted when the context exits."""
    path = create_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        file_system.delete(hadoop_path, True)
