"""Shared fixtures. TEST_DATA_DIR points to the directory of sample tables at several scale factors."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import builders
from tillscope.session import build_session, local_conf


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Results must not depend on the session time zone, so use one with a large UTC offset.
    session = build_session(
        "tests", local_conf() | {"spark.sql.session.timeZone": "Pacific/Honolulu"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(set_conf: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def executed_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed or written during the test."""
    plans = []

    def spy_on(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_plan)

    spy_on(type(spark.range(0)), "checkpoint")
    for method_name in ("parquet", "csv", "save"):
        spy_on(DataFrameWriter, method_name)
    return plans


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables with nulls, empty strings, non-finite numbers, ties and duplicates."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"),
        pos_lines=builders.make_edge_case_lines(1500, seed=1),
        pos_deliveries=builders.make_edge_case_deliveries(60, seed=2),
        pos_text_lines=builders.make_edge_case_text_lines(400, seed=3),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
