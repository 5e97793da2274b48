"""Training tests on synthetic history in which order book imbalance predicts the price."""

import json
import threading
import time
from dataclasses import replace

import numpy as np
import pytest
from tests.market import seconds_after_open, write_tables
from tickloom.plans import fitting, labels
from tickloom.plans.signals import sequence_score, signal_generation, tree_score
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.settings import Settings

SMALL_SETTINGS = Settings(trees=20, tree_depth=3, min_tree_rows=500)
KEY_COLUMNS = ("ts", "trading_symbol")


@pytest.fixture(scope="module")
def shared_store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


def test_parallel_fit_preserves_order_and_uses_one_scheduler_pool_per_thread(spark):
    session = spark.newSession()
    barrier = threading.Barrier(4, timeout=30)
    fit_calls = []
    session.conf.set(fitting.FIT_PARALLELISM_OPTION, 4)

    def fit(scope) -> None:
        fit_calls.append(
            (scope.id, spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
        )
        barrier.wait()

    fitting.fit_in_parallel(session.range(0, 32, numPartitions=5), fit)
    assert [scope_id // 4 for scope_id, _ in fit_calls] == [
        scope_id // 4 for scope_id in range(32)
    ]
    assert len({pool for _, pool in fit_calls}) == 4
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None

    def fail_on_first_scope(scope) -> None:
        fit_calls.append(1 / scope.id)
        time.sleep(0.2)

    fit_calls.clear()
    with pytest.raises(ZeroDivisionError):
        fitting.fit_in_parallel(session.range(32), fail_on_first_scope)
    assert len(fit_calls) < 8


@pytest.fixture
def swinging_market(tmp_path) -> str:
    def make_tick(step: int) -> dict:
        imbalance = int(400 * np.cos((step + 6) / 20))
        price = 100 + 5 * np.sin(step / 20)
        bid = {"price": price - 0.05, "quantity": 500 + imbalance}
        ask = {"price": price + 0.05, "quantity": 500 - imbalance}
        quote = {"last_price": price, "depth": {"buy": [bid], "sell": [ask]}}
        return {
            "tick_id": step,
            "received_at": seconds_after_open(5 * step),
            "instrument_token": 9,
            **quote,
        }

    return write_tables(
        tmp_path / "inputs", feed_ticks=[make_tick(step) for step in range(1100)]
    )
