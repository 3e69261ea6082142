from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(pytestconfig: pytest.Config, data_root: Path) -> str:
    return str(data_root / (pytestconfig.getoption("tables") or "sf0.01"))


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": 3})
