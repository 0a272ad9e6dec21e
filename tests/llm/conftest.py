"""Fixtures that apply scalability checks to every query plan in these tests."""

import re

import pytest

from tests import support


@pytest.fixture(autouse=True)
def scalable_plans():
    with support.only_scalable_plans():
        yield


@pytest.fixture
def without_python(monkeypatch):
    """Extend the scalability check to reject plans that run Python on the executors."""
    assert_scalable = support.assert_scalable

    def assert_native_plan(df):
        assert_scalable(df)
        assert not re.search("Python|Pandas|Arrow", support.plan_of(df))

    monkeypatch.setattr(support, "assert_scalable", assert_native_plan)
