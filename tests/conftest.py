"""Shared fixtures: the Spark session, data directories, and threshold overrides that force large-scale code paths."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.tables import make_edge_case_tables, write_tables
from tillroll.clustering import cells, density, spanning
from tillroll.operators import baskets, browse, skew
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[4]", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force join salting, group chunking, cell blocking and graph contraction on inputs of a few hundred rows."""
    for module, name, value in [
        (skew, "SMALL_INPUT_BYTES", 0),
        (skew, "HOT_KEY_ROWS", 5),
        (skew, "PROBE_FRACTION", 1.0),
        (baskets, "CHUNK_PRODUCTS", 3),
        (browse, "REQUESTS_PER_SCAN", 7),
        (cells, "BLOCK_ROWS", 48),
        (spanning, "LOCAL_EDGES", 12),
        (density, "STRETCHES_PER_TASK", 6),
    ]:
        monkeypatch.setattr(module, name, value)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)
