from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from bizreg.session import build_session

    work = tempfile.mkdtemp(prefix="bizreg-tests-", dir="/tmp")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{work}/warehouse", "spark.checkpoint.dir": f"{work}/checkpoints"},
    )
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
