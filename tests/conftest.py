import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ebbwatch import settings
from ebbwatch.session import build_session
from tests import builders
from tests.sessions import configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("planted"), **builders.make_churn_signal_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-scale query plans on small inputs: disable broadcast joins and split hot keys."""
    overrides = {
        settings.MAX_BROADCAST_BYTES: "-1",
        settings.MAX_GROUP_ROWS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, overrides):
        yield


@pytest.fixture
def one_file_per_batch(spark) -> Iterator[None]:
    with configured(spark, {settings.MAX_BATCH_BYTES: "1"}):
        yield


@pytest.fixture
def foreign_session(spark) -> Iterator[None]:
    """Use a non-UTC session time zone with daylight saving time, and disable ANSI mode."""
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, overrides):
        yield
