"""Streaming pipeline for raw broker JSON messages, with per-tick lineage.

Messages arrive in text files, one JSON line each, ordered by ``received_at`` and ``message_id``, and are deduplicated
before parsing. The receiver does not number the ticks in a message, so ``tick_id`` is assigned as the tick's position
among all ticks with the same arrival timestamp. It is independent of batch boundaries and, with the timestamp, is used
to join the ``message_ticks`` table to each tick's feature row and signal.
"""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import utc_date
from tickloom.operators.timelines import plan_slices, with_row_numbers
from tickloom.plans.features import book_columns
from tickloom.schemas import (
    FEATURE_COLUMNS,
    FEED_MESSAGE_SCHEMA,
    LIVE_FEATURE_ROW_SCHEMA,
    SIGNAL_SCHEMA,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.storage import create_table, create_scratch_dir
from tickloom.sources.ticks import (
    MESSAGE_FILE_OPTIONS,
    MESSAGE_LINE_SCHEMA,
    flatten_ticks,
    message_status,
    message_ticks,
    extract_messages,
    quarantine_messages,
    read_tick_table,
    with_parsed_ticks,
)
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    Arrivals,
    FileFeed,
    landing_time,
    deduplicate_and_validate_batch,
    replay_recording,
)
from tickloom.streaming.live import Connection, feature_inputs, run_live
from tickloom.streaming.state import read_batch_metadata, write_batch_metadata

log = logging.getLogger(__name__)

MESSAGE_ORDER = ["received_at", "message_id"]

# One row per tick. A message without ticks gets a single row with ``tick_no`` 0.
TRACED_TICK_SCHEMA = (
    "message_id long, tick_no int, received_at timestamp, status string, event_ts timestamp, instrument_token long, "
    "tick_id long"
)


def trace_ticks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Left-join ``message_ticks`` to features and signals, flagging the ``stored`` version of each tick."""
    ticks = spark.read.schema(TRACED_TICK_SCHEMA).parquet(f"{store_dir}/message_ticks")
    stored_ticks = read_tick_table(spark, f"{store_dir}/ticks").select(
        *MESSAGE_ORDER, "tick_no", F.lit(True).alias("won")
    )
    features = spark.read.schema(LIVE_FEATURE_ROW_SCHEMA).parquet(
        f"{store_dir}/features"
    )
    signals = spark.read.schema(
        StructType([*SIGNAL_SCHEMA, LIVE_FEATURE_ROW_SCHEMA["tick_id"]])
    ).parquet(f"{store_dir}/signals")

    join_keys = [*ARRIVAL_ORDER, "instrument_token"]
    signal_columns = ["model_version", "signal", "confidence"]
    return (
        ticks.join(stored_ticks, [*MESSAGE_ORDER, "tick_no"], "left")
        .join(
            features.withColumnRenamed("ts", "received_at").select(
                *join_keys, *FEATURE_COLUMNS
            ),
            join_keys,
            "left",
        )
        .join(
            signals.withColumnRenamed("ts", "received_at").select(
                *join_keys, *signal_columns
            ),
            join_keys,
            "left",
        )
        .withColumn("stored", F.when(F.col("tick_no") > 0, F.col("won").isNotNull()))
        .select(
            *ticks.drop("tick_id", "day", "batch_id").columns,
            "stored",
            *FEATURE_COLUMNS,
            *signal_columns,
        )
    )


def live_messages_to_signals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
    stop: threading.Event | None = None,
    retrain: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the live pipeline on a JSON message ``feed`` and trace each tick to its stored row, features and signal.

    Output tables, ``stop`` and ``retrain`` behave as in ``live_ticks_to_signals``. An unparseable message is written
    to ``quarantine`` once, in the batch it arrives in. Malformed lines are also quarantined, but are excluded from
    the trace. An array element that is not a JSON object is treated as a tick with all fields null.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    trace_table = f"{store_dir}/message_ticks"
    checkpoint = f"{store_dir}/checkpoints/live_messages"
    if feed is None:
        recorded_messages = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
            f"{data_dir}/feed_messages.parquet"
        )
        feed = replay_recording(
            recorded_messages,
            "received_at",
            f"{store_dir}/replays/messages",
            **MESSAGE_FILE_OPTIONS,
        )
    message_stream = extract_messages(
        feed.stream(spark, MESSAGE_LINE_SCHEMA, **MESSAGE_FILE_OPTIONS), landing_time()
    )
    received_at = F.col("received_at")
    numbering_dir = f"{checkpoint}/numbering"

    def parse_and_materialize(messages: DataFrame) -> DataFrame:
        parsed = with_parsed_ticks(messages).withColumn(
            "payload", F.when(F.col("ticks").isNull(), F.col("payload"))
        )
        parsed.write.mode("overwrite").parquet(f"{checkpoint}/newest_messages")
        return messages.sparkSession.read.schema(parsed.schema).parquet(
            f"{checkpoint}/newest_messages"
        )

    def unpack_batch(batch: DataFrame, batch_id: int) -> tuple[DataFrame, Arrivals]:
        valid_lines, malformed_lines = (
            batch.drop("landed_at").filter(received_at.isNull() == is_malformed)
            for is_malformed in (False, True)
        )
        arrivals = deduplicate_and_validate_batch(
            valid_lines, batch_id, f"{checkpoint}/seen", MESSAGE_ORDER, feed
        )
        parsed = parse_and_materialize(arrivals.rows.union(malformed_lines))
        log.info(
            "%d messages set aside",
            quarantine_messages(parsed, f"{store_dir}/quarantine"),
        )

        ticks_per_message = F.array_size("ticks")
        tick_count, last_ts_tick_count = parsed.agg(
            F.sum(ticks_per_message),
            F.sum(F.when(received_at == arrivals.last, ticks_per_message)),
        ).first()
        tick_count = tick_count or 0
        last_ts_tick_count = last_ts_tick_count or 0
        nested_ticks = message_ticks(parsed).withColumns(book_columns())
        flat_ticks = flatten_ticks(
            nested_ticks,
            [*MESSAGE_ORDER, "tick_no", "ts", "trading_symbol", *book_columns()],
        )
        slices = plan_slices(flat_ticks, time="received_at", row_count=tick_count)
        flat_ticks = with_row_numbers(
            flat_ticks, "tick_id", ["received_at"], ["message_id", "tick_no"], slices
        )

        # Messages with the same timestamp can span batches, so continue their tick IDs from the previous batch.
        tick_id_offset = (
            read_batch_metadata(spark, numbering_dir)[batch_id - 1][
                "ticks_of_last_instant"
            ]
            if batch_id
            else 0
        )
        tick_id = F.col("tick_id") + F.when(
            received_at == arrivals.previous, tick_id_offset
        ).otherwise(0)
        flat_ticks = flat_ticks.withColumns(
            {"tick_id": tick_id, "exchange": F.lit(settings.exchange)}
        )
        flat_ticks.write.mode("overwrite").parquet(f"{checkpoint}/newest_ticks")
        flat_ticks = batch.sparkSession.read.schema(flat_ticks.schema).parquet(
            f"{checkpoint}/newest_ticks"
        )
        last_ts_tick_count += (
            tick_id_offset if arrivals.last == arrivals.previous else 0
        )
        write_batch_metadata(
            spark,
            numbering_dir,
            batch_id,
            {"ticks_of_last_instant": last_ts_tick_count},
        )

        message_statuses = parsed.select(
            *MESSAGE_ORDER, F.lit(0).alias("tick_no"), message_status().alias("status")
        )
        (
            flat_ticks.select(
                *MESSAGE_ORDER,
                "tick_no",
                F.col("ts").alias("event_ts"),
                "instrument_token",
                "tick_id",
            )
            .withColumn("status", F.lit("ok"))
            .unionByName(
                message_statuses.dropna().filter(F.col("status") != "ok"),
                allowMissingColumns=True,
            )
            .withColumns({"day": utc_date("received_at"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(trace_table)
        )
        # The tick table identifies ticks by their position within the message, as it does for ticks loaded from files.
        return flat_ticks.drop("tick_id"), arrivals.unpacked_to(
            feature_inputs(flat_ticks), tick_count
        )

    create_table(spark, trace_table, TRACED_TICK_SCHEMA, divided_also_by="batch_id")
    run_live(
        Connection("messages", feed, message_stream, unpack_batch),
        data_dir,
        store_dir,
        checkpoint,
        stop,
        retrain,
        settings,
    )
    return trace_ticks(spark, store_dir)
