"""Helpers for Python code that runs on executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark import cloudpickle

_Function = TypeVar("_Function", bound=Callable)


def make_portable(function: _Function) -> _Function:
    """Pickle this package by value so `function` can run on executors that lack the package."""
    cloudpickle.register_pickle_by_value(sys.modules["chipledger"])
    return function


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, stop)` into one array."""
    lengths = np.maximum(stops - starts, 0)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
