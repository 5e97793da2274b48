"""Storage guarantees of the batch jobs: reruns are idempotent and unaffected day partitions are not rewritten."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.market import (
    HOT_TOKEN,
    DAYS,
    SESSION_STARTS,
    seconds_after_open,
    create_df,
    make_stored_tick,
    write_tables,
)
from tickloom.functions.columns import utc_date
from tickloom.plans.evaluation import paper_trade_book
from tickloom.schemas import PAPER_TRADE_SCHEMA, TICK_SCHEMA
from tickloom.sources import duckdb_sql
from tickloom.sources.instruments import universe_refresh
from tickloom.sources.storage import create_scratch_dir
from tickloom.sources.ticks import (
    ROW_GROUP_OPTION,
    append_pending_ticks,
    create_store,
    feature_history_scan,
    message_file_ingest,
    message_quarantine,
    read_tick_table,
    store_bootstrap,
    tick_history_scan,
    tick_store_upsert,
)


def list_partition_files(table_path: str, day: object = "*") -> set[Path]:
    return set(Path(table_path).glob(f"**/day={day}/**/*.parquet"))


def test_bootstrap_is_idempotent(spark, data_dir, store):
    store_bootstrap(spark, data_dir, store)
    files = list_partition_files(store)
    assert_same_rows(
        store_bootstrap(spark, data_dir, store),
        run_sql(duckdb_sql.STORE_SUMMARY, data_dir),
    )
    assert list_partition_files(store) == files


def test_interrupted_bootstrap_resumes_and_preserves_duplicates(spark, data_dir, store):
    store_bootstrap(spark, data_dir, store)
    for table in ("ticks", "features", "signals"):
        Path(store, table, "_HISTORY_LOADED").unlink()
        shutil.rmtree(f"{store}/{table}/day={DAYS[1]}")
    assert_same_rows(
        store_bootstrap(spark, data_dir, store),
        run_sql(duckdb_sql.STORE_SUMMARY, data_dir),
    )


def test_single_day_refresh_overwrites_only_that_partition(
    spark, data_dir, tables, store, tmp_path
):
    dump_rows = [
        row
        for row in tables["instrument_dump"]
        if row["instrument_type"] == "FUT"
        or (row["dump_date"], row["instrument_token"]) == (DAYS[1], HOT_TOKEN)
    ]
    subset_dir = write_tables(
        tmp_path / "shrunk",
        instrument_dump=dump_rows,
        index_quotes=tables["index_quotes"],
    )
    universe_refresh(spark, data_dir, store)
    first_day_files = list_partition_files(store, DAYS[0])
    universe_refresh(spark, subset_dir, store, DAYS[1])
    later_rows = collect_rows(
        universe_refresh(spark, subset_dir, store, DAYS[2]).filter(
            F.col("dump_date") > DAYS[0]
        )
    )
    assert list_partition_files(store, DAYS[0]) == first_day_files
    assert [(row["dump_date"], row["instrument_token"]) for row in later_rows] == [
        (DAYS[1], HOT_TOKEN)
    ]


def test_upsert_is_idempotent_and_preserves_other_partitions(
    spark, tables, store, tmp_path
):
    last_session_ticks = [
        tick
        for tick in tables["feed_ticks"]
        if (tick["exchange_timestamp"] or SESSION_STARTS[0]) >= SESSION_STARTS[2]
    ]
    data_dir = write_tables(
        tmp_path / "outage", **tables | {"feed_ticks": last_session_ticks}
    )
    store_bootstrap(spark, data_dir, store)
    first_day_files = list_partition_files(store, DAYS[0])
    merged = tick_store_upsert(spark, data_dir, store).toArrow()
    assert_same_rows(tick_store_upsert(spark, data_dir, store), merged)
    assert list_partition_files(store, DAYS[0]) == first_day_files


def test_upsert_failure_during_overwrite_loses_no_data(
    spark, data_dir, tables, store, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def delete_partition_and_fail(writer, path):
        if path == f"{store}/ticks":
            shutil.rmtree(f"{path}/day={DAYS[0]}")
            raise OSError("power cut")
        original_write(writer, path)

    store_bootstrap(spark, data_dir, store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DataFrameWriter, "parquet", delete_partition_and_fail)
        tick_store_upsert(spark, data_dir, store)
    assert read_tick_table(spark, f"{store}/ticks").count() == len(
        tables["stored_ticks"]
    )
    assert_same_rows(
        tick_store_upsert(spark, data_dir, store),
        run_sql(duckdb_sql.MERGED_TICK_TABLE, data_dir),
    )


@pytest.mark.parametrize(
    "job",
    [tick_store_upsert, message_file_ingest, store_bootstrap],
    ids=lambda job: job.__name__,
)
def test_batch_jobs_merge_pending_ticks_from_crashed_stream(
    spark, store, tmp_path, job
):
    pending_df = create_df(
        spark,
        [make_stored_tick(seconds_after_open(n), 9, "A", 1.0) for n in range(50)],
        TICK_SCHEMA,
    )
    append_pending_ticks(pending_df, f"{store}/ticks", "crashed-run")
    result_df = job(spark, write_tables(tmp_path / "empty"), store)
    assert (
        result_df.agg(F.sum("row_count")).first()[0]
        if job is store_bootstrap
        else result_df.count()
    ) == 50
    assert_same_rows(
        spark.read.parquet(f"{store}/ticks").select(TICK_SCHEMA.names), pending_df
    )


def count_returned_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    """Execute ``df`` and count the rows it returns and the rows its file scans decode. AQE must be disabled."""
    returned_count = len(df.collect())
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return returned_count, sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_symbol_history_scan_prunes_row_groups(spark, store, tmp_path):
    session = spark.newSession()
    for name, value in {
        ROW_GROUP_OPTION: 50,
        "spark.sql.adaptive.enabled": False,
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    rows = [
        make_stored_tick(seconds_after_open(n / 10), n % 40, f"S{n % 40}", 1.0)
        for n in range(4000)
    ]
    data_dir = write_tables(
        tmp_path / "inputs", stored_ticks=rows, stored_features=rows
    )
    store_bootstrap(session, data_dir, store)
    features_df = feature_history_scan(session, data_dir, store, symbol="S17")
    ticks_df = tick_history_scan(session, data_dir, f"{store}/ticks", symbol="S17")
    assert (
        count_returned_and_scanned_rows(features_df)
        == count_returned_and_scanned_rows(ticks_df)
        == (100, 100)
    )


def test_message_file_ingest_is_idempotent(spark, data_dir, store, tmp_path):
    landing_dir = tmp_path / "landing"
    messages_df = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    messages_df.write.json(
        str(landing_dir), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    # Simulate a line truncated by a partial write.
    (landing_dir / "torn.json").write_text('{"message_id": 0, "rece\n')

    message_file_ingest(spark, data_dir, store, str(landing_dir))
    ticks_df = message_file_ingest(spark, data_dir, store, str(landing_dir))
    assert_same_rows(ticks_df, run_sql(duckdb_sql.MESSAGE_TICK_TABLE, data_dir))
    quarantine_df = message_quarantine(spark, data_dir, store, str(landing_dir))
    is_truncated = F.col("received_at").isNull()
    assert_same_rows(
        quarantine_df.filter(~is_truncated),
        run_sql(duckdb_sql.UNREADABLE_MESSAGES, data_dir),
    )
    assert [row.payload for row in quarantine_df.filter(is_truncated).collect()] == [
        '{"message_id": 0, "rece'
    ]


def test_reingesting_older_message_does_not_overwrite_newer_tick(
    spark, store, tmp_path
):
    for message_id in (1, 2, 1):
        message = {
            "message_id": message_id,
            "received_at": seconds_after_open(0),
            "payload": f'[{{"last_price": {message_id}}}]',
        }
        ticks_df = message_file_ingest(
            spark, write_tables(tmp_path / "inputs", feed_messages=[message]), store
        )
    assert [row.last_price for row in ticks_df.collect()] == [2]


def test_paper_trade_booking_is_idempotent(spark, data_dir, store):
    create_store(spark, store)
    booked_trades = paper_trade_book(spark, data_dir, store).toArrow()
    assert_same_rows(paper_trade_book(spark, data_dir, store), booked_trades)
    assert set(booked_trades["status"].to_pylist()) == {"CLOSED", "OPEN", "CANCELLED"}


def test_lookback_scan_prunes_earlier_partitions(spark, data_dir, tables, store):
    feature_history_scan(spark, data_dir, store)
    for file in list_partition_files(store, DAYS[0]):
        file.write_text("made unreadable for the test")
    since = SESSION_STARTS[2] + timedelta(minutes=1)
    features_df = feature_history_scan(
        spark, data_dir, store, now=since + timedelta(hours=4), symbol="ACE100PE"
    )
    expected = [
        row
        for row in tables["stored_features"]
        if row["ts"] > since and row["trading_symbol"] == "ACE100PE"
    ]
    assert [row["ts"] for row in collect_rows(features_df)] == sorted(
        row["ts"] for row in expected
    )


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(create_scratch_dir(spark, "test"))
    assert scratch_dir.is_dir()
    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_paper_trades_table_accepts_external_appends(spark, store):
    # Synthetic trades.
    trades = [
        {
            "ts": seconds_after_open(day * 86_400),
            "trade_id": f"trade-{day}",
            "action": "BUY",
            "quantity": 25,
        }
        for day in range(2)
    ]
    create_store(spark, store)
    for trade in trades:
        trade_df = create_df(spark, [trade], PAPER_TRADE_SCHEMA).withColumn(
            "day", utc_date("ts")
        )
        trade_df.write.mode("append").partitionBy("day").parquet(
            f"{store}/paper_trades"
        )
    create_store(spark, store)
    assert_same_rows(
        spark.read.parquet(f"{store}/paper_trades").drop("day"),
        create_df(spark, trades, PAPER_TRADE_SCHEMA),
    )
