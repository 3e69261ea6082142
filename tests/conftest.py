from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from basketweave.plans.limits import ConfigLimit
from basketweave.session import build_session
from tests.odd_rows import write_with_edge_case_rows
from tests.support import load_duckdb_tables

# Tests run many short queries, which are fastest with only the C1 JIT compiler enabled.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR as it is, such as sf0.01",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further Spark setting",
    )


@pytest.fixture(scope="session")
def spark(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        **dict(setting.split("=", 1) for setting in pytestconfig.getoption("conf")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(
    pytestconfig: pytest.Config,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the test data directory, by default the smallest dataset with handwritten edge-case rows added."""
    if dataset_name := pytestconfig.getoption("tables"):
        return str(data_root / dataset_name)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def db(data_dir: str) -> duckdb.DuckDBPyConnection:
    return load_duckdb_tables(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override limits or session settings for one test, to force the query plans used for large data."""
    original_values = {}

    def apply_overrides(settings: dict) -> None:
        for setting, value in settings.items():
            key = setting.key if isinstance(setting, ConfigLimit) else setting
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
