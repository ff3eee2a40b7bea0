import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerspark import TableFolder, Warehouse
from ledgerspark.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from ledgerspark.runtime import session_builder
from tests.awkward import generate_edge_case_ledger
from tests.small_bank import SMALL_BANK
from tests.support import write_folder

# The tests compile thousands of plans and run each once, so the optimising JIT compiler is not worth its overhead.
_SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("ledgerspark tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{_SHORT_JOB_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths: no broadcasts and a hot-key threshold of 20 rows."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "0")
    session.conf.set(HOT_KEY_ROWS, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_ledger(seed=2)
    )


@pytest.fixture
def ledger(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a table folder containing only the given rows."""
    return lambda **tables: write_folder(tmp_path_factory.mktemp("ledger"), **tables)


@pytest.fixture
def bank(spark: SparkSession, ledger: Callable[..., str]) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from ``SMALL_BANK``, with optional table overrides."""

    def make_warehouse(**overrides: list) -> Warehouse:
        folder = ledger(**SMALL_BANK | overrides)
        return Warehouse(spark, f"{folder}/warehouse", base=TableFolder(spark, folder))

    return make_warehouse
