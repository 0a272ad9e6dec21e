"""Versioned manifest files that list the data folders of each table in a registry."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from chipledger.sources import files

# Folders under the root are saved relative to it, so that a registry can be moved or copied.
_RELATIVE_PREFIX = "./"


class ConcurrentCommitError(RuntimeError):
    """Another job committed this version first; retry against the latest version."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a registry. Version 0 is empty and has no manifest file.

    `folders` lists each table's data paths, oldest first. `progress` records the steps that jobs
    have completed, and `namespace` is where the tables are registered in the Spark catalog.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    namespace: str | None = None


def _get_manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search, avoiding a directory listing.

    This relies on versions being numbered consecutively from 1.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _get_manifest_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def _rebase_manifest(manifest: Manifest, old_prefix: str, new_prefix: str) -> Manifest:
    """Return a copy of the manifest with `old_prefix` replaced by `new_prefix` in its paths."""
    folders = {
        name: [
            (
                new_prefix + path.removeprefix(old_prefix)
                if path.startswith(old_prefix)
                else path
            )
            for path in paths
        ]
        for name, paths in manifest.folders.items()
    }
    return replace(manifest, folders=folders)


def load(spark: SparkSession, root: str, version: int | None = None) -> Manifest:
    """Load the manifest for `version` under `root`, defaulting to the latest."""
    if version is None:
        version = _find_latest_version(spark, root)
    if version == 0:
        return Manifest()
    manifest = Manifest(
        **json.loads(files.read_text(spark, _get_manifest_path(root, version)))
    )
    return _rebase_manifest(manifest, _RELATIVE_PREFIX, f"{root}/")


def save(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Commit the manifest, raising ConcurrentCommitError if its version already exists."""
    manifest_json = json.dumps(
        asdict(_rebase_manifest(manifest, f"{root}/", _RELATIVE_PREFIX)), indent=1
    )
    try:
        files.create_text(
            spark, _get_manifest_path(root, manifest.version), manifest_json
        )
    except FileExistsError as exc:
        raise ConcurrentCommitError(
            f"{root} already has a version {manifest.version}"
        ) from exc
