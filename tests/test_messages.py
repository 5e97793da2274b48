"""Compare the JSON message stream with the batch load, reference SQL and row-by-row reference signals."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.landing import (
    LandingZone,
    run_with_crash_and_restart,
    compute_hot_swap_signals,
)
from tests.market import HOT_TOKEN, seconds_after_open, write_tables
from tickloom.operators.timelines import plan_slices, with_row_numbers
from tickloom.schemas import FEED_MESSAGE_SCHEMA, TICK_SCHEMA
from tickloom.sources.duckdb_sql import MESSAGE_TICK_TABLE, UNREADABLE_MESSAGES
from tickloom.sources.ticks import MESSAGE_FILE_OPTIONS
from tickloom.streaming.duckdb_sql import MESSAGE_TRACE_UP_TO_FEATURES
from tickloom.streaming.feeds import replay_recording
from tickloom.streaming.messages import MESSAGE_ORDER, live_messages_to_signals

SIGNAL_COLUMNS = ["model_version", "signal", "confidence"]


def assert_trace_matches_reference(trace_df, data_dir, models: dict) -> None:
    assert_same_rows(
        trace_df.drop(*SIGNAL_COLUMNS), run_sql(MESSAGE_TRACE_UP_TO_FEATURES, data_dir)
    )
    rows = collect_rows(trace_df, *MESSAGE_ORDER, "tick_no")
    # Use the row index as the symbol, so it serves as a sort key and maps each signal back to its tick.
    features = [
        row | {"ts": row["received_at"], "trading_symbol": n}
        for n, row in enumerate(rows)
    ]
    signals = compute_hot_swap_signals(
        [row for row in features if row["mid_price"] is not None], models
    )
    assert signals
    expected = {
        signal["trading_symbol"]: pytest.approx(
            [signal[name] for name in SIGNAL_COLUMNS]
        )
        for signal in signals
    }
    assert {
        n: [row[name] for name in SIGNAL_COLUMNS]
        for n, row in enumerate(rows)
        if row["signal"]
    } == expected


def test_recorded_message_trace_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    models = {
        name: run_sql(f"FROM {name}", data_dir).to_pylist()
        for name in ("tree_models", "sequence_models")
    }
    assert_trace_matches_reference(
        live_messages_to_signals(spark, str(data_dir)), data_dir, models
    )


def test_stream_tolerates_crash_duplicate_files_and_malformed_input(
    spark, tables, store, tmp_path, monkeypatch, reported
):
    # Synthetic input: messages with the same arrival time and a malformed element, plus a truncated line.
    payloads = (
        json.dumps(
            [7, {"instrument_token": HOT_TOKEN, "last_price": 1 + n % 5, "volume": n}]
        )
        for n in range(12)
    )
    tied_messages = [
        {"message_id": -n, "received_at": seconds_after_open(200), "payload": payload}
        for n, payload in enumerate(payloads, start=1)
    ]
    rows = sorted(
        tables["feed_messages"] + tied_messages,
        key=lambda row: [row[name] for name in MESSAGE_ORDER],
    )
    data_dir = write_tables(tmp_path / "inputs", **tables | {"feed_messages": rows})
    landing_zone = LandingZone(tmp_path, "feed_messages")
    split_index = rows.index(tied_messages[5])
    (landing_zone.folder / "torn").write_text('{"message_id": 0, "rece\n')

    job = partial(live_messages_to_signals, spark, data_dir, store)
    assert_trace_matches_reference(
        run_with_crash_and_restart(
            job, landing_zone, [rows[:split_index], rows], monkeypatch, "/signals"
        ),
        data_dir,
        tables,
    )
    assert_same_rows(
        spark.read.parquet(f"{store}/ticks").select(TICK_SCHEMA.names),
        run_sql(MESSAGE_TICK_TABLE, data_dir),
    )
    quarantine_df = spark.read.parquet(f"{store}/quarantine")
    is_truncated = F.col("received_at").isNull()
    assert_same_rows(
        quarantine_df.filter(~is_truncated), run_sql(UNREADABLE_MESSAGES, data_dir)
    )
    assert quarantine_df.filter(is_truncated).count() == 1
    assert reported("messages set aside") >= quarantine_df.count()
    assert not spark.read.parquet(f"{store}/instruments").isEmpty()


def test_row_numbers_span_range_partitions_for_skewed_timestamp(spark, small_tasks):
    skewed_ts = F.timestamp_seconds(
        F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") % 100)
    )
    df = spark.range(3000).withColumn("ts", skewed_ts).repartition(7)
    slices = plan_slices(df)
    assert slices.width is not None
    numbered_df = with_row_numbers(df, "place", ["ts"], ["id"], slices).select(
        "id", "place"
    )
    assert sorted(numbered_df.collect()) == [
        (n, n // (100 if n % 2 else 2) + 1) for n in range(3000)
    ]


def test_message_burst_exceeding_task_size_matches_reference(
    spark, tables, store, tmp_path, small_tasks
):
    # Synthetic messages with the same arrival time, as happens after a reconnect.
    ticks = [
        {"instrument_token": HOT_TOKEN, "last_price": 1 + n % 7, "volume": n}
        for n in range(300)
    ]
    payloads = (
        json.dumps(ticks[start : start + 5]) for start in range(0, len(ticks), 5)
    )
    burst = [
        {
            "message_id": n - 100,
            "received_at": seconds_after_open(200),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path / "inputs",
        **tables | {"feed_messages": tables["feed_messages"] + burst},
    )
    recorded_df = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
        f"{data_dir}/feed_messages.parquet"
    )
    feed = replay_recording(
        recorded_df,
        "received_at",
        str(tmp_path / "landing"),
        batches=1,
        **MESSAGE_FILE_OPTIONS,
    )
    assert_trace_matches_reference(
        live_messages_to_signals(spark, data_dir, store, feed), data_dir, tables
    )
