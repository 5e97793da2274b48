"""Tests for streaming minute bars: late ticks, corrections and crash recovery."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.market import seconds_after_open
from tickloom.streaming import bars
from tickloom.streaming.duckdb_sql import MINUTE_BARS

pytestmark = pytest.mark.usefixtures("frequent_snapshots")


def make_tick(
    tick_id: int, offset_seconds: float, price: float, volume: int, token: int = 9
) -> dict:
    timestamps = {
        "received_at": seconds_after_open(100_000 + tick_id),
        "exchange_timestamp": seconds_after_open(offset_seconds),
    }
    return {
        "tick_id": tick_id,
        "instrument_token": token,
        "last_price": price,
        "volume": volume,
    } | timestamps


def test_result_is_independent_of_batch_order(
    spark, data_dir, store, feed, feed_pieces
):
    batches = [feed_pieces[index] for index in (3, 1, 2, 0, 1)]
    result = feed.run_anew_for_each(
        batches, partial(bars.minute_bars_stream, spark, data_dir, store)
    )
    assert_same_rows(result, run_sql(MINUTE_BARS, data_dir))


def test_correction_replaces_tick_without_rewriting_unaffected_partitions(
    spark, data_dir, store, feed
):
    def process_batch(*ticks: dict) -> list[tuple]:
        result = feed.run_anew_for_each(
            [list(ticks)], partial(bars.minute_bars_stream, spark, data_dir, store)
        )
        return [
            (row["high"], row["day_volume"], row["traded"])
            for row in collect_rows(result, "minute_start")
        ]

    initial_ticks = [
        make_tick(1, 0, 1.0, 10),
        make_tick(2, 1, 99.0, 50),
        make_tick(3, 3600, 2.0, 30),
        make_tick(4, 7200, 3.0, 60),
    ]
    assert process_batch(*initial_ticks, make_tick(5, 10_800, 4.0, 70)) == [
        (99, 50, 50),
        (2, 50, 0),
        (3, 60, 10),
        (4, 70, 10),
    ]
    last_hour_files = list(Path(store).glob("bars/*/hour=6/*.parquet"))
    assert process_batch(make_tick(6, 1, 1.5, 20)) == [
        (1.5, 20, 20),
        (2, 30, 10),
        (3, 60, 30),
        (4, 70, 10),
    ]
    assert process_batch(make_tick(7, 3600, 0.0, 30), initial_ticks[2]) == [
        (1.5, 20, 20),
        (3, 60, 40),
        (4, 70, 10),
    ]
    assert list(Path(store).glob("bars/*/hour=6/*.parquet")) == last_hour_files != []


def test_recovers_hour_partition_lost_in_crash(
    spark, data_dir, store, feed, monkeypatch
):
    def delete_partition_and_fail(*_) -> None:
        shutil.rmtree(f"{store}/bars/day=2025-03-12/hour=4")
        raise OSError("power cut")

    job = partial(bars.minute_bars_stream, spark, data_dir, store)
    feed.run_anew_for_each(
        [[make_tick(1, 1000, 1.0, 10, token=8), make_tick(2, 1000, 2.0, 20)]], job
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(bars, "_replace_changed_hours", delete_partition_and_fail)
        feed.run_anew_for_each([[make_tick(3, 4000, 3.0, 25)]], job)
    assert [
        (row["close"], row["traded"]) for row in collect_rows(job(feed.feed), "close")
    ] == [(1, 10), (2, 20), (3, 5)]
