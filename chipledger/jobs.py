"""Discover jobs: public functions that take `(spark, data_dir, ...)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from chipledger import plans, streaming

Job = Callable[..., DataFrame]


def find_jobs(
    *packages: ModuleType, folder_argument: str = "data_dir"
) -> dict[str, Job]:
    """Find public functions in `packages` that take `spark` and `folder_argument` first."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                leading_params = list(inspect.signature(function).parameters)[:2]
                if is_public and leading_params == ["spark", folder_argument]:
                    jobs[name] = function
    return jobs


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    return find_jobs(plans, streaming)


@cache
def all_commands() -> dict[str, Job]:
    """Return all jobs plus the `(spark, registry, ...)` commands that need an existing registry."""
    return all_jobs() | find_jobs(plans, streaming, folder_argument="registry")


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default arguments, or None if it has none."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
