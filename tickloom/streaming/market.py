"""Streaming jobs for market and feed monitoring: quotes, ingest rates, spot, open interest, indicators and labels.

Each job reads landing files from ``feed``, or replays the recorded table if no feed is given. It writes a table to the
store and returns it when the stream terminates. Checkpoints are also kept in the store, so a rerun resumes the job.

Output is appended as one partition per day and batch. Writes are idempotent: a retried batch overwrites its own
partitions and never produces duplicates.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import SECOND, utc_date
from tickloom.operators.timelines import (
    MAX_BROADCAST_ROWS,
    plan_slices,
    partition_by_segment,
)
from tickloom.plans.features import (
    bollinger_steps,
    price_change_steps,
    recent_activity_steps,
    rsi_steps,
    with_indicators,
    with_price_range,
)
from tickloom.plans.labels import with_labels
from tickloom.plans.options import get_market_state_ticks, with_market_state
from tickloom.schemas import (
    CALL,
    EVENT_TIME_COLUMNS,
    FEATURE_ROW_SCHEMA,
    FEED_TICK_SCHEMA,
    INDEX,
    INSTRUMENT_DUMP_SCHEMA,
    PUT,
    TICK_SCHEMA,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.instruments import join_instrument_master
from tickloom.sources.storage import (
    create_table,
    resolve_hadoop_path,
    create_scratch_dir,
)
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    FileFeed,
    landing_time,
    deduplicate_and_validate_batch,
    replay_recording,
)
from tickloom.streaming.state import StateFolders, read_batch_metadata
from tickloom.streaming.watch import FeedWatch

log = logging.getLogger(__name__)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each instrument by event time, breaking ties by latest arrival."""
    quote = F.struct(
        "ts",
        "received_at",
        "tick_id",
        "last_price",
        "volume",
        "bid1_price",
        "ask1_price",
    )
    return (
        quotes.groupBy("instrument_token")
        .agg(F.max(quote).alias("quote"))
        .select("instrument_token", "quote.*")
    )


def latest_quote_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
) -> DataFrame:
    """Maintain each instrument's latest price and best bid and ask in ``quotes``.

    Late ticks never override newer quotes. A batch writes only the instruments that ticked in it, with a periodic full
    snapshot. Instruments therefore never drop out of the table, and applying ``get_latest_quotes`` to it gives current
    quotes after every batch.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/quotes"
    if feed is None:
        recorded_df = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        replay_df = recorded_df.select(
            "tick_id",
            "instrument_token",
            *EVENT_TIME_COLUMNS,
            "last_price",
            "volume",
            "depth",
        )
        feed = replay_recording(replay_df, "received_at", f"{store_dir}/replays/quotes")

    quotes = (
        feed.stream(spark, FEED_TICK_SCHEMA)
        .filter(F.col("instrument_token") != 0)
        .select(
            "instrument_token",
            F.coalesce(*EVENT_TIME_COLUMNS).alias("ts"),
            *ARRIVAL_ORDER,
            "last_price",
            "volume",
            F.get("depth.buy", 0)["price"].alias("bid1_price"),
            F.get("depth.sell", 0)["price"].alias("ask1_price"),
        )
        .fillna(0)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = StateFolders.of_batch(batch_id, table_path)
        if state.is_snapshot:
            batch_df = batch_df.union(
                spark.read.schema(quotes.schema).parquet(*state.before)
            )
        get_latest_quotes(batch_df).write.mode("overwrite").parquet(state.after)

    spark.createDataFrame([], quotes.schema).limit(0).write.mode("ignore").parquet(
        f"{table_path}/slot=-1"
    )
    writer = quotes.writeStream.foreachBatch(process_batch).trigger(**feed.trigger)
    writer.start(
        checkpointLocation=f"{store_dir}/checkpoints/quotes"
    ).awaitTermination()
    return get_latest_quotes(spark.read.schema(quotes.schema).parquet(table_path)).drop(
        "received_at"
    )


def ingest_stats_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return tick counts, running totals and rates per 30-second window, logging progress and backlog.

    Each batch writes partial counts that are summed on read, so every row is counted however late its file lands. Feed
    status is also logged on a timer, so it stays visible while the feed is idle.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/ingest_intervals"
    if feed is None:
        recorded_df = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        feed = replay_recording(
            recorded_df.select(ARRIVAL_ORDER),
            "received_at",
            f"{store_dir}/replays/ingest_intervals",
        )

    tick_stream = feed.stream(spark, FEED_TICK_SCHEMA).select(
        "received_at", landing_time()
    )
    monitor = FeedWatch(spark, {"ticks": feed}, settings.stats_seconds)
    schema = "window_start timestamp, ticks long, last_received_at timestamp"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (
            batch_df.groupBy(
                F.window(
                    "received_at", f"{settings.stats_seconds} seconds"
                ).start.alias("window_start")
            )
            .agg(
                F.count("*").alias("ticks"),
                F.max("received_at").alias("last_received_at"),
            )
            .withColumns({"day": utc_date("window_start"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table_path)
        )
        tick_count, landed_at = batch_df.agg(F.count("*"), F.max("landed_at")).first()
        monitor.count("ticks", tick_count, landed_at)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%d ticks counted, %d files waiting",
                tick_count,
                feed.backlog(spark, landed_at)[0],
            )

    create_table(spark, table_path, schema, divided_also_by="batch_id")
    writer = tick_stream.writeStream.foreachBatch(process_batch).trigger(**feed.trigger)
    with monitor.reporting_on(
        writer.start(checkpointLocation=f"{store_dir}/checkpoints/ingest_intervals")
    ) as query:
        query.awaitTermination()

    # Add prior days' totals to the intraday running total, so the unpartitioned window only sees one row per day.
    intervals = (
        spark.read.schema(schema)
        .parquet(table_path)
        .groupBy("day", "window_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    cumulative_window = Window.orderBy("day")
    daily_offsets = (
        intervals.groupBy("day")
        .agg(
            F.sum("ticks").alias("day_ticks"), F.min("window_start").alias("day_start")
        )
        .select(
            "day",
            (F.sum("day_ticks").over(cumulative_window) - F.col("day_ticks")).alias(
                "ticks_before"
            ),
            F.min("day_start").over(cumulative_window).alias("first_start"),
        )
    )
    running_total = F.col("ticks_before") + F.sum("ticks").over(
        Window.partitionBy("day").orderBy("window_start")
    )
    elapsed_seconds = (
        F.unix_seconds("window_start")
        - F.unix_seconds("first_start")
        + settings.stats_seconds
    )
    return (
        intervals.join(daily_offsets, "day")
        .withColumn("total_ticks", running_total)
        .select(
            "window_start",
            "ticks",
            (F.col("ticks") / settings.stats_seconds).alias("ticks_per_second"),
            "total_ticks",
            (F.col("total_ticks") / elapsed_seconds).alias("overall_rate"),
            "last_received_at",
        )
    )


def put_call_ratio_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
) -> DataFrame:
    """Append the underlying's open interest and put-call ratio as of each tick's arrival to ``put_call_ratios``.

    Only ticks of listed instruments are included. State holds the latest open interest for each option.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/put_call_ratios"
    checkpoint = f"{store_dir}/checkpoints/put_call_ratios"
    schema = "tick_id long, received_at timestamp, name string, put_oi long, call_oi long, pcr_oi double"
    columns = [
        "tick_id",
        "received_at",
        "instrument_token",
        "trading_symbol",
        "last_price",
        "oi",
    ]
    if feed is None:
        recorded_df = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        feed = replay_recording(
            recorded_df.select(columns),
            "received_at",
            f"{store_dir}/replays/put_call_ratios",
        )

    tick_stream = (
        feed.stream(spark, FEED_TICK_SCHEMA)
        .filter(F.col("instrument_token") != 0)
        .select(*columns, F.col("received_at").alias("ts"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = deduplicate_and_validate_batch(
            batch_df, batch_id, f"{checkpoint}/seen", ARRIVAL_ORDER, feed
        )
        instruments = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
            f"{data_dir}/instrument_dump.parquet"
        )
        instruments = instruments.filter(
            F.col("dump_date").between(arrivals.first.date(), arrivals.last.date())
        )
        enriched_ticks = join_instrument_master(
            arrivals.rows, instruments, arrivals.slices, counted=batch_df
        ).filter(F.col("name").isNotNull())
        state = StateFolders.of_batch(batch_id, f"{checkpoint}/marks")
        state_ticks = spark.read.schema(
            get_market_state_ticks(enriched_ticks).schema
        ).parquet(*state.before)
        ticks = enriched_ticks.persist().unionByName(
            state_ticks, allowMissingColumns=True
        )

        (
            with_market_state(ticks, arrivals.slices, counted=ticks)
            .filter(F.col("received_at").isNotNull())
            .select("tick_id", "received_at", "name", "put_oi", "call_oi", "pcr_oi")
            .withColumns({"day": utc_date("received_at"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table_path)
        )
        get_market_state_ticks(
            ticks if state.is_snapshot else enriched_ticks
        ).write.mode("overwrite").parquet(state.after)
        enriched_ticks.unpersist()

    create_table(spark, table_path, schema, divided_also_by="batch_id")
    query = (
        tick_stream.writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
        .start(checkpointLocation=checkpoint)
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path).drop("day", "batch_id")


def spot_asof_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
) -> DataFrame:
    """As-of join each option tick to the last index price received before it and append to ``option_spots``.

    State holds the latest tick for each index.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/option_spots"
    checkpoint = f"{store_dir}/checkpoints/option_spots"
    schema = (
        "tick_id long, received_at timestamp, instrument_token long, name string, strike double, spot double, "
        "spot_tick_id long"
    )
    columns = [
        "tick_id",
        "received_at",
        "instrument_token",
        "trading_symbol",
        "last_price",
        "oi",
    ]
    if feed is None:
        recorded_df = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        feed = replay_recording(
            recorded_df.select(columns),
            "received_at",
            f"{store_dir}/replays/option_spots",
        )

    tick_stream = (
        feed.stream(spark, FEED_TICK_SCHEMA)
        .filter(F.col("instrument_token") != 0)
        .select(*columns, F.col("received_at").alias("ts"))
        .fillna(0, "last_price")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = deduplicate_and_validate_batch(
            batch_df, batch_id, f"{checkpoint}/seen", ARRIVAL_ORDER, feed
        )
        instruments = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
            f"{data_dir}/instrument_dump.parquet"
        )
        instruments = instruments.filter(
            F.col("dump_date").between(arrivals.first.date(), arrivals.last.date())
        )
        enriched_ticks = join_instrument_master(
            arrivals.rows, instruments, arrivals.slices, counted=batch_df
        )
        state = StateFolders.of_batch(batch_id, f"{checkpoint}/spots")
        state_ticks = spark.read.schema(
            get_market_state_ticks(enriched_ticks).schema
        ).parquet(*state.before)
        ticks = enriched_ticks.persist().unionByName(
            state_ticks, allowMissingColumns=True
        )

        (
            with_market_state(ticks, arrivals.slices, counted=ticks)
            .filter(F.col("instrument_type").isin(CALL, PUT))
            .select(
                "tick_id",
                "received_at",
                "instrument_token",
                "name",
                "strike",
                "spot",
                "spot_tick_id",
            )
            .withColumns({"day": utc_date("received_at"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table_path)
        )
        index_ticks = (ticks if state.is_snapshot else enriched_ticks).filter(
            F.col("instrument_type") == INDEX
        )
        get_market_state_ticks(index_ticks).write.mode("overwrite").parquet(state.after)
        enriched_ticks.unpersist()

    create_table(spark, table_path, schema, divided_also_by="batch_id")
    query = (
        tick_stream.writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
        .start(checkpointLocation=checkpoint)
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path).drop("day", "batch_id")


def late_tick_indicator_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append rolling event-time indicators to ``indicators``, allowing ten seconds for late ticks and corrections.

    Ticks beyond the allowed lateness go to ``late_ticks``. Lateness is measured from each tick's event and arrival
    times rather than a watermark, so it is independent of batch boundaries. Rows that a late tick could still change
    go to the ``status=provisional`` partition, which every batch overwrites, so the table is complete whenever the
    stream stops.

    State holds the pending ticks and each instrument's most recent finalized ticks.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/indicators"
    checkpoint = f"{store_dir}/checkpoints/indicators"
    value_columns = [
        "last_price",
        "price_change_30s",
        "high_30s",
        "low_30s",
        "rsi_14",
        "bb_width",
    ]
    schema = ", ".join(
        [
            "instrument_token long",
            "ts timestamp",
            *(f"{name} double" for name in value_columns),
        ]
    )
    if feed is None:
        recorded_df = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        replay_df = recorded_df.select(
            "tick_id",
            "instrument_token",
            *EVENT_TIME_COLUMNS,
            "last_price",
            "volume",
            "oi",
        )
        feed = replay_recording(
            replay_df, "received_at", f"{store_dir}/replays/indicators"
        )

    tick_stream = (
        feed.stream(spark, FEED_TICK_SCHEMA)
        .filter(F.col("instrument_token") != 0)
        .select(
            *ARRIVAL_ORDER,
            "instrument_token",
            F.coalesce(*EVENT_TIME_COLUMNS).alias("ts"),
            "last_price",
            "volume",
            "oi",
        )
        .fillna(0)
    )
    indicators = [
        build_steps(settings)
        for build_steps in (
            price_change_steps,
            recent_activity_steps,
            rsi_steps,
            bollinger_steps,
        )
    ]
    deadline = F.timestamp_micros(
        F.unix_micros("ts") + settings.lateness_seconds * SECOND
    )
    dedup_window = Window.partitionBy("ts", "instrument_token").orderBy(
        F.desc("received_at"), F.desc("tick_id")
    )
    recency_window = Window.partitionBy("instrument_token").orderBy(F.desc("ts"))

    def get_recent_ticks(ticks: DataFrame) -> DataFrame:
        ranked_ticks = ticks.withColumn("recency", F.row_number().over(recency_window))
        return ranked_ticks.filter(F.col("recency") < settings.history_ticks).drop(
            "recency"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = deduplicate_and_validate_batch(
            batch_df,
            batch_id,
            f"{checkpoint}/seen",
            ARRIVAL_ORDER,
            feed,
            ties_in_order=False,
        )
        (
            arrivals.rows.filter(F.col("received_at") > deadline)
            .withColumns({"day": utc_date("received_at"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(f"{store_dir}/late_ticks")
        )

        on_time_ticks = arrivals.rows.filter(F.col("received_at") <= deadline)
        history_state = StateFolders.of_batch(batch_id, f"{checkpoint}/history")
        pending_state = StateFolders.of_batch(batch_id, f"{checkpoint}/waiting")
        history = spark.read.schema(on_time_ticks.schema).parquet(*history_state.before)
        pending_ticks = (
            on_time_ticks.union(
                spark.read.schema(on_time_ticks.schema).parquet(
                    *pending_state.before[-1:]
                )
            )
            .withColumn("version", F.row_number().over(dedup_window))
            .filter(F.col("version") == 1)
            .drop("version")
            .coalesce(arrivals.slices.tasks)
            .persist()
        )

        tokens = pending_ticks.select("instrument_token").distinct()
        if pending_ticks.count() <= MAX_BROADCAST_ROWS:
            tokens = F.broadcast(tokens)
        lookback_ticks = get_recent_ticks(
            history.join(tokens, "instrument_token", "semi")
        ).withColumn("written", F.lit(True))
        timelines = pending_ticks.withColumn("written", F.lit(False)).unionByName(
            lookback_ticks
        )
        segments = partition_by_segment(
            timelines, ["instrument_token"], settings.history_ticks - 1, arrivals.slices
        )
        output_df = (
            with_price_range(with_indicators(segments, *indicators), settings)
            .filter(~F.col("written") & ~F.col("borrowed"))
            .select(
                "instrument_token",
                "ts",
                *value_columns,
                utc_date("ts").alias("day"),
                F.lit(batch_id).alias("batch_id"),
            )
            .persist()
        )
        is_final = deadline < arrivals.last
        for status, condition, mode in (
            ("final", is_final, "dynamic"),
            ("provisional", ~is_final, "static"),
        ):
            writer = (
                output_df.filter(condition)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", mode)
            )
            writer.partitionBy("day", "batch_id").parquet(
                f"{table_path}/status={status}"
            )

        finalized_ticks = pending_ticks.filter(is_final)
        get_recent_ticks(
            finalized_ticks.union(history)
            if history_state.is_snapshot
            else finalized_ticks
        ).write.mode("overwrite").parquet(history_state.after)
        pending_ticks.filter(~is_final).write.mode("overwrite").parquet(
            pending_state.after
        )
        output_df.unpersist()
        pending_ticks.unpersist()

    create_table(
        spark, f"{table_path}/status=final", schema, divided_also_by="batch_id"
    )
    query = (
        tick_stream.writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
        .start(checkpointLocation=checkpoint)
    )
    query.awaitTermination()
    return (
        spark.read.schema(schema).parquet(table_path).drop("status", "day", "batch_id")
    )


def forward_label_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
    tick_feed: FileFeed | None = None,
    input_ends: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label each feature row in ``feed`` once the next 90 seconds of ticks have arrived, and append it to ``labels``.

    Both feeds are ordered by ``ts``, but either may lag the other. A Spark stream-stream join would match each feature
    row with every tick in its tolerance window, so this job buffers the features and ticks that may still match in
    state and applies the batch labelling logic.

    A label is written only once it is final. Trailing rows are therefore deferred to a later run unless ``input_ends``
    declares that no more files will land, which is implied when both feeds are replays.
    """
    input_ends = input_ends or (feed is None and tick_feed is None)
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/labels"
    checkpoint = f"{store_dir}/checkpoints/labels"
    schema = "ts timestamp, trading_symbol string, mid_price double, future_ts timestamp, future_price double, label int"
    feature_columns = ["ts", "trading_symbol", "mid_price"]
    tick_columns = ["ts", "trading_symbol", "instrument_token", "last_price"]
    if feed is None:
        recorded_df = spark.read.schema(FEATURE_ROW_SCHEMA).parquet(
            f"{data_dir}/stored_features.parquet"
        )
        feed = replay_recording(
            recorded_df.select(feature_columns),
            "ts",
            f"{store_dir}/replays/label_features",
        )
    if tick_feed is None:
        recorded_df = spark.read.schema(TICK_SCHEMA).parquet(
            f"{data_dir}/stored_ticks.parquet"
        )
        tick_feed = replay_recording(
            recorded_df.select(tick_columns), "ts", f"{store_dir}/replays/label_ticks"
        )

    features = feed.stream(spark, FEATURE_ROW_SCHEMA)
    ticks = tick_feed.stream(spark, TICK_SCHEMA)
    combined_stream = features.select(
        *feature_columns, F.lit(False).alias("is_tick")
    ).unionByName(
        ticks.select(*tick_columns, F.lit(True).alias("is_tick")),
        allowMissingColumns=True,
    )
    horizon = settings.horizon_seconds * SECOND
    tolerance = settings.horizon_slack_seconds * SECOND
    is_tick = F.col("is_tick")
    micros = F.unix_micros("ts")
    file_system, end_marker = resolve_hadoop_path(spark, f"{checkpoint}/_ENDED")

    def write_labels(combined_df: DataFrame, is_final: Column, batch_id: int) -> None:
        ready_features = combined_df.filter(~is_tick & is_final).select(feature_columns)
        (
            with_labels(
                ready_features,
                combined_df.filter(is_tick),
                settings,
                plan_slices(combined_df),
            )
            .filter(F.col("label").isNotNull())
            .drop("future_return")
            .withColumns({"day": utc_date("ts"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table_path)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if file_system.exists(end_marker):
            raise ValueError(
                "Files have landed after the declared end of the input, and could change written labels"
            )
        new_features, new_ticks = (
            deduplicate_and_validate_batch(
                batch_df.filter(condition),
                batch_id,
                f"{checkpoint}/seen_{name}",
                key_columns,
                source,
                ties_in_order=False,
            )
            for name, condition, key_columns, source in (
                ("features", ~is_tick, ["ts", "trading_symbol", "mid_price"], feed),
                ("ticks", is_tick, ["ts", "instrument_token"], tick_feed),
            )
        )
        state = StateFolders.of_batch(batch_id, f"{checkpoint}/waiting")
        pending_df = spark.read.schema(combined_stream.schema).parquet(
            *state.before[-1:]
        )
        combined_df = (
            new_features.rows.union(new_ticks.rows).union(pending_df).persist()
        )

        # A label is final once no more ticks can arrive within its tolerance window. A tick is evicted from state once
        # it precedes the horizon of every pending or future feature row.
        max_feature_micros = F.unix_micros(F.lit(new_features.last))
        max_tick_micros = F.unix_micros(F.lit(new_ticks.last))
        is_final = micros + horizon + tolerance < max_tick_micros
        can_still_match = micros >= F.least(
            max_feature_micros + horizon, max_tick_micros - tolerance
        )
        write_labels(combined_df, is_final, batch_id)
        combined_df.filter(
            F.when(is_tick, can_still_match).otherwise(~is_final)
        ).write.mode("overwrite").parquet(state.after)
        combined_df.unpersist()

    create_table(spark, table_path, schema, divided_also_by="batch_id")
    query = (
        combined_stream.writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
        .start(checkpointLocation=checkpoint)
    )
    query.awaitTermination()
    if input_ends:
        file_system.createNewFile(end_marker)
        next_batch_id = (
            max(read_batch_metadata(spark, f"{checkpoint}/seen_ticks"), default=-1) + 1
        )
        state_paths = StateFolders.of_batch(
            next_batch_id, f"{checkpoint}/waiting"
        ).before[-1:]
        write_labels(
            spark.read.schema(combined_stream.schema).parquet(*state_paths),
            F.lit(True),
            next_batch_id,
        )
    return spark.read.schema(schema).parquet(table_path).drop("day", "batch_id")
