import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.landing import LandingZone, split_into_batches
from tests.market import DirtyMarketData, write_tables
from tickloom.__main__ import SESSION_OPTIONS
from tickloom.operators.timelines import TASK_ROWS_OPTION
from tickloom.streaming import state
from tickloom.streaming.feeds import ARRIVAL_ORDER


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickloom-tests")
        .config(map=SESSION_OPTIONS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Midnight in this zone falls within trading hours, which exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Denver")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the recorded tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """Generate dirty market data as rows keyed by table name."""
    return DirtyMarketData(seed=7).tables()


@pytest.fixture(scope="session")
def data_dir(
    tables: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the dirty market data as input tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")


def _with_spark_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows per task so that a few hundred rows exercise the code paths meant for billions."""
    yield from _with_spark_conf(spark, TASK_ROWS_OPTION, "100")


@pytest.fixture
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    yield from _with_spark_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"
    )


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable size-based broadcast joins by making every table exceed the broadcast threshold."""
    for module in (
        "operators.timelines",
        "sources.instruments",
        "plans.training",
        "plans.signals",
    ):
        monkeypatch.setattr(f"tickloom.{module}.MAX_BROADCAST_ROWS", 0)
    yield from _with_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def frequent_snapshots(monkeypatch) -> None:
    """Snapshot every two batches, so that four batches complete one rotation of the state directories."""
    monkeypatch.setattr(state, "BATCHES_PER_SNAPSHOT", 2)


@pytest.fixture
def feed(tmp_path) -> LandingZone:
    return LandingZone(tmp_path, "feed_ticks")


@pytest.fixture
def feed_pieces(tables) -> list[list[dict]]:
    return split_into_batches(tables["feed_ticks"], ARRIVAL_ORDER, 4)


@pytest.fixture
def reported(caplog) -> Callable[[str], int]:
    """Return a function that sums a logged counter across all batches."""
    caplog.set_level(logging.INFO, "tickloom")
    return lambda counter: sum(
        record.args[0]
        for record in caplog.records
        if record.msg.startswith(f"%d {counter}")
    )
