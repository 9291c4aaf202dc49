"""Shared pytest fixtures, including the SparkSession and test data directories."""

import os
import uuid
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables, write_tables
from trayline.operators import salting
from trayline.session import build_session
from trayline.sources.store import Transaction


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # This time zone has a DST transition during the term. Results must not depend on it.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def remote(spark, tmp_path):
    """Mount the test's temporary directory at a ViewFS URI that only Hadoop can resolve."""
    mount = f"mount{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount}.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return f"viewfs://{mount}/shared"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def salt_everything(configure, monkeypatch):
    """Sample a third of the rows so that hot keys are detected even in the smallest tables."""
    configure({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(salting, "ROWS_PER_SAMPLED_ROW", 3)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects ``Stopped`` just before or just after the next commit."""

    def inject_failure(after=False):
        original_commit = Transaction.commit

        def failing_commit(transaction, label=None):
            monkeypatch.setattr(Transaction, "commit", original_commit)
            if after:
                original_commit(transaction, label)
            raise Stopped

        monkeypatch.setattr(Transaction, "commit", failing_commit)

    return inject_failure
