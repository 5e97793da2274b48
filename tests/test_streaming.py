"""Check that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import logging
import threading
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.landing import (
    LandingZone,
    split_into_batches,
    make_ticks,
    run_with_crash_and_restart,
)
from tests.market import seconds_after_open, make_stored_tick
from tickloom.plans.labels import training_set_build
from tickloom.plans.signals import signal_generation, tree_score
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.duckdb_sql import OPTION_UNIVERSE
from tickloom.streaming import duckdb_sql, market
from tickloom.streaming.feeds import ARRIVAL_ORDER, FileFeed, replay_recording

FEATURE_ORDER = ["ts", "trading_symbol"]

pytestmark = pytest.mark.usefixtures("frequent_snapshots")


def test_replay_delivers_all_rows_in_order_across_batches(
    spark, data_dir, tables, store
):
    batches = []
    recorded_df = spark.read.parquet(f"{data_dir}/feed_ticks.parquet").select(
        ARRIVAL_ORDER
    )
    feed = replay_recording(recorded_df, "received_at", f"{store}/replay", batches=5)
    stream_df = spark.readStream.schema(recorded_df.schema).load(
        feed.folder, maxFilesPerTrigger=feed.files_per_batch
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    )
    writer.trigger(**feed.trigger).start(
        checkpointLocation=f"{store}/checkpoint"
    ).awaitTermination()
    delivered_rows = [row for batch in batches for row in batch]
    assert (len(batches), len(delivered_rows)) == (5, len(tables["feed_ticks"]))
    assert delivered_rows == sorted(delivered_rows)


def test_older_ticks_do_not_overwrite_latest_quotes(
    spark, data_dir, store, feed, feed_pieces
):
    quotes_df = feed.run_anew_for_each(
        feed_pieces[::-1], partial(market.latest_quote_stream, spark, data_dir, store)
    )
    assert_same_rows(quotes_df, run_sql(duckdb_sql.LATEST_QUOTES, data_dir))


def test_ingest_counts_survive_restarts_and_are_reported(
    spark, data_dir, tables, store, feed, feed_pieces, reported
):
    rates_df = feed.run_anew_for_each(
        feed_pieces, partial(market.ingest_stats_stream, spark, data_dir, store)
    )
    assert_same_rows(rates_df, run_sql(duckdb_sql.INGEST_RATES, data_dir))
    assert reported("ticks counted") == len(tables["feed_ticks"])


def test_nine_day_late_file_is_counted_and_logged_as_backlog(
    spark, data_dir, store, feed, caplog
):
    caplog.set_level(logging.INFO, "tickloom")
    for tick_id, day in enumerate([9, 10, 0]):
        feed.land(
            [{"tick_id": tick_id, "received_at": seconds_after_open(day * 86_400)}]
        )
    rates_df = market.ingest_stats_stream(
        spark, data_dir, store, FileFeed(feed.feed.folder, files_per_batch=1)
    )
    assert [row["total_ticks"] for row in collect_rows(rates_df, "window_start")] == [
        1,
        2,
        3,
    ]
    assert [record.args for record in caplog.records if "waiting" in record.msg] == [
        (1, 2),
        (1, 1),
        (1, 0),
    ]


def test_rerun_on_recording_resumes_replay(spark, data_dir, store):
    market.ingest_stats_stream(spark, data_dir, store)
    assert_same_rows(
        market.ingest_stats_stream(spark, data_dir, store),
        run_sql(duckdb_sql.INGEST_RATES, data_dir),
    )


def test_open_interest_survives_restarts_and_duplicate_batch(
    spark, data_dir, store, feed, feed_pieces
):
    batches = [*feed_pieces[:3], feed_pieces[0], feed_pieces[3]]
    ratios_df = feed.run_anew_for_each(
        batches, partial(market.put_call_ratio_stream, spark, data_dir, store)
    )
    assert_same_rows(ratios_df, run_sql(duckdb_sql.LIVE_PUT_CALL_RATIO, data_dir))


def test_ticks_with_same_arrival_time_can_span_batches(spark, data_dir, store, feed):
    ticks = [
        tick
        | {
            "received_at": seconds_after_open(5),
            "exchange_timestamp": tick["received_at"],
        }
        for tick in make_ticks(range(3))
    ]
    job = partial(market.late_tick_indicator_stream, spark, data_dir, store)
    assert feed.run_anew_for_each([[ticks[2]], [ticks[0]], ticks], job).count() == 3


@pytest.mark.parametrize(
    "written", ["/option_spots", "/spots/slot=1"], ids=["rows", "state"]
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, data_dir, tables, store, feed, monkeypatch, written
):
    job = partial(market.spot_asof_stream, spark, data_dir, store)
    batches = split_into_batches(tables["feed_ticks"], ARRIVAL_ORDER, 2)
    spots_df = run_with_crash_and_restart(job, feed, batches, monkeypatch, written)
    assert_same_rows(spots_df, run_sql(duckdb_sql.LIVE_OPTION_SPOTS, data_dir))


def test_buffered_ticks_survive_restarts_and_late_ticks_are_quarantined(
    spark, data_dir, tables, store, feed, feed_pieces
):
    indicators_df = feed.run_anew_for_each(
        feed_pieces, partial(market.late_tick_indicator_stream, spark, data_dir, store)
    )
    assert_same_rows(indicators_df, run_sql(duckdb_sql.ON_TIME_INDICATORS, data_dir))

    def get_arrival_delay(tick):
        return tick["received_at"] - (
            tick["exchange_timestamp"] or tick["last_trade_time"] or tick["received_at"]
        )

    ticks_with_token = (
        tick for tick in tables["feed_ticks"] if tick["instrument_token"]
    )
    late_tick_ids = {
        tick["tick_id"]
        for tick in ticks_with_token
        if get_arrival_delay(tick).total_seconds() > 10
    }
    assert [
        row["tick_id"]
        for row in collect_rows(spark.read.parquet(f"{store}/late_ticks"), "tick_id")
    ] == sorted(late_tick_ids)


def test_on_time_correction_is_applied_after_restart(spark, data_dir, store, feed):
    tick = {
        "tick_id": 1,
        "instrument_token": 9,
        "received_at": seconds_after_open(0),
        "exchange_timestamp": seconds_after_open(0),
        "last_price": 1.0,
    }
    correction = tick | {
        "tick_id": 2,
        "received_at": seconds_after_open(1),
        "last_price": 2.0,
    }
    next_tick = tick | {
        "tick_id": 3,
        "received_at": seconds_after_open(20),
        "exchange_timestamp": seconds_after_open(20),
        "last_price": 3.0,
    }
    job = partial(market.late_tick_indicator_stream, spark, data_dir, store)
    assert [
        row["last_price"] for row in collect_rows(feed.run_anew_for_each([[tick]], job))
    ] == [1]
    feed.run_anew_for_each([[correction, next_tick]], job)
    rows = collect_rows(spark.read.parquet(f"{store}/indicators"), "ts")
    assert [(row["last_price"], row["status"]) for row in rows] == [
        (2, "final"),
        (3, "provisional"),
    ]


@pytest.mark.parametrize(
    "turns", ["ffftt", "ttfff"], ids=["features ahead", "ticks ahead"]
)
def test_labels_wait_for_slower_stream(spark, data_dir, tables, store, tmp_path, turns):
    landing_zones = {
        "f": LandingZone(tmp_path, "stored_features"),
        "t": LandingZone(tmp_path, "stored_ticks"),
    }
    pending_batches = {
        "f": split_into_batches(tables["stored_features"], FEATURE_ORDER),
        "t": split_into_batches(tables["stored_ticks"], FEATURE_ORDER, 2),
    }
    for source in turns:
        landing_zones[source].land(pending_batches[source].pop(0))
        market.forward_label_stream(
            spark, data_dir, store, landing_zones["f"].feed, landing_zones["t"].feed
        )
    # Redelivered rows must not be labelled twice.
    landing_zones["f"].land(tables["stored_features"])
    labels_df = market.forward_label_stream(
        spark, data_dir, store, landing_zones["f"].feed, landing_zones["t"].feed, True
    )
    assert_same_rows(labels_df, run_sql(duckdb_sql.FORWARD_LABELS, data_dir))


def test_label_is_written_only_when_final(spark, data_dir, store, tmp_path):
    feature_zone = LandingZone(tmp_path, "stored_features")
    tick_zone = LandingZone(tmp_path, "stored_ticks")
    job = partial(
        market.forward_label_stream, spark, data_dir, store, feature_zone.feed
    )
    feature_zone.land(
        [{"ts": seconds_after_open(0), "trading_symbol": "A", "mid_price": 100.0}]
    )
    assert tick_zone.run_anew_for_each(
        [[make_stored_tick(seconds_after_open(60), 2, "A", 110.0)]], job
    ).isEmpty()
    tied_and_later_ticks = [
        make_stored_tick(seconds_after_open(60), 1, "A", 90.0),
        make_stored_tick(seconds_after_open(91), 3, "B", 1.0),
    ]
    assert [
        row.label
        for row in tick_zone.run_anew_for_each([tied_and_later_ticks], job).collect()
    ] == [0]
