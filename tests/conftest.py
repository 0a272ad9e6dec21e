"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from chipledger.session import start_session
from chipledger.sources import files
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, only_scalable_plans, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "chipledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # With isolation enabled, each query gets its own class loader and recompiles its code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Skip checksum files, since Hadoop calls chmod for every file it creates.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def with_settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_on_a_cluster(with_settings):
    with with_settings(CLUSTER_LIKE_CONF):
        yield


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over typical data, edge-case data in many partitions, and empty tables."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_on_a_cluster")
    with only_scalable_plans():
        yield request.getfixturevalue(request.param)


@pytest.fixture
def data_of(tmp_path_factory):
    """Return a factory that writes lists of rows to a data directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "registry")


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that fails a job after it writes all its data but before it commits.

    The failure is injected into the first commit whose manifest contains the given marker.
    """

    @contextmanager
    def fail_before_commit(marker: str):
        original_create_text = files.create_text

        def create_text_or_fail(spark, path, text):
            if marker in text:
                raise OSError("stopped by the test")
            original_create_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
