import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="starmart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_DIR.parent / "odd") if not (DATA_DIR / "odd").exists() else str(DATA_DIR / "odd")
