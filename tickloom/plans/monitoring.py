"""Monitoring reports for feed health and feature drift."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import SECOND, utc_date
from tickloom.operators.timelines import plan_slices, with_running_max
from tickloom.schemas import EVENT_TIME_COLUMNS, FEATURE_COLUMNS, FEED_TICK_SCHEMA
from tickloom.settings import DEFAULT_SETTINGS, Settings

# Quantile sketches have a relative rank error of at most 1/2000; distinct counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 2_000
HLL_PRECISION_BITS = 14


def stage_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count ticks per arrival date at each pipeline stage, from the feed to the tick table and live feature rows."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")

    feed = feed.fillna(0, ["instrument_token", "last_price"]).withColumn(
        "ts", F.coalesce(*EVENT_TIME_COLUMNS)
    )
    feed = feed.withColumn("priced", F.col("last_price") > 0)
    ticks = feed.groupBy("tick_id", "received_at", "instrument_token", "priced").count()
    received_date = utc_date("received_at").alias("received_date")
    has_token = F.col("instrument_token") != 0
    has_price = F.col("priced")

    received_counts = ticks.groupBy(received_date).agg(
        F.sum("count").alias("rows_received"),
        F.count("*").alias("ticks"),
        F.count_if(~has_token).alias("without_token"),
        F.count_if(has_token & ~has_price).alias("unpriced"),
        F.count_if(has_token & has_price).alias("priced"),
    )
    # Only each instrument's first few ticks are ranked. Spark applies the window group limit before the shuffle.
    arrival_window = Window.partitionBy("instrument_token").orderBy(
        "received_at", "tick_id"
    )
    warm_up_counts = (
        ticks.filter(has_token)
        .withColumn("arrival_no", F.row_number().over(arrival_window))
        .filter(F.col("arrival_no") < settings.warm_up_ticks)
        .groupBy(received_date)
        .agg(
            F.count_if(~has_price).alias("warming_unpriced"),
            F.count_if(has_price).alias("warming_priced"),
        )
    )
    stored_counts = (
        feed.groupBy("instrument_token", "ts")
        .agg(F.max("received_at").alias("received_at"))
        .groupBy(received_date)
        .agg(F.count("*").alias("ticks_stored"))
    )
    return (
        received_counts.join(warm_up_counts, "received_date", "left")
        .join(stored_counts, "received_date", "left")
        .fillna(0)
        .select(
            "received_date",
            "rows_received",
            "ticks",
            "without_token",
            (F.col("warming_unpriced") + F.col("warming_priced")).alias("warming_up"),
            (F.col("unpriced") - F.col("warming_unpriced")).alias("without_price"),
            (F.col("priced") - F.col("warming_priced")).alias("features_computed"),
            "ticks_stored",
        )
    )


def late_tick_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report out-of-order tick counts and the maximum event-time lag per instrument and day."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    slices = plan_slices(feed, time="received_at")

    ticks = (
        feed.filter(F.col("instrument_token") != 0)
        .select(
            "tick_id",
            "received_at",
            "instrument_token",
            F.unix_micros(F.coalesce(*EVENT_TIME_COLUMNS)).alias("happened"),
        )
        .distinct()
    )
    lag = F.col("newest") - F.col("happened")
    return (
        with_running_max(
            ticks,
            "newest",
            F.col("happened"),
            ["instrument_token"],
            ["received_at", "tick_id"],
            slices,
        )
        .groupBy("instrument_token", utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(lag > 0).alias("out_of_order"),
            F.count_if(lag > settings.lateness_seconds * SECOND).alias("over_10s"),
            (F.max(lag) / SECOND).alias("max_lag_seconds"),
        )
    )


def feed_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find intraday feed gaps longer than 30 seconds, which need to be backfilled from a recording.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first and last arrivals are
    sorted.
    """
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    gap_seconds = (F.unix_micros("resumed_at") - F.unix_micros("silent_from")) / SECOND
    return (
        feed.groupBy(
            F.window("received_at", f"{settings.stats_seconds} seconds"),
            utc_date("received_at").alias("day"),
        )
        .agg(
            F.min("received_at").alias("resumed_at"),
            F.max("received_at").alias("last_arrival"),
        )
        .withColumn(
            "silent_from",
            F.lag("last_arrival").over(Window.partitionBy("day").orderBy("resumed_at")),
        )
        .filter(gap_seconds > settings.stats_seconds)
        .select(
            F.col("day").alias("received_date"),
            "silent_from",
            "resumed_at",
            gap_seconds.alias("silent_seconds"),
        )
    )


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 exchange-to-receiver latency per hour."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    delay = F.unix_micros("received_at") - F.unix_micros("exchange_timestamp")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        feed.filter(F.col("exchange_timestamp").isNotNull())
        .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            F.max(delay).alias("max_delay_us"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p95_us"),
            quantiles[2].alias("p99_us"),
        )
    )


def active_instruments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active instruments per half hour and per day, to detect dropped subscriptions.

    The feed is scanned once: each daily HyperLogLog sketch is the union of that day's half-hourly sketches.
    """
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    return (
        feed.filter(F.col("instrument_token") != 0)
        .groupBy(F.window("received_at", "30 minutes").start.alias("half_hour"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg("instrument_token", HLL_PRECISION_BITS).alias("sketch"),
        )
        .withColumn("day", F.window("half_hour", "1 day").start)
        .unpivot(["ticks", "sketch"], ["half_hour", "day"], "period", "period_start")
        .groupBy("period", "period_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("instruments"),
        )
    )


def feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate daily percentiles of each feature's finite values, to monitor feature drift."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    # Building the sketches costs more than a shuffle, so repartition when there are fewer input files than cores.
    if len(features.inputFiles()) < spark.sparkContext.defaultParallelism:
        features = features.repartition(spark.sparkContext.defaultParallelism)

    probabilities = F.lit([percent / 100 for percent in percents])
    summaries = []
    for name in FEATURE_COLUMNS:
        finite_value = F.when(F.abs(name) < math.inf, F.col(name))
        quantiles = F.percentile_approx(
            finite_value, probabilities, QUANTILE_ACCURACY
        ).alias("quantiles")
        summaries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(finite_value).alias("value_count"),
                quantiles,
            )
        )
    return (
        features.groupBy(utc_date("ts").alias("trade_date"))
        .agg(F.array(summaries).alias("summaries"))
        .select("trade_date", F.inline("summaries"))
        .select("*", F.posexplode("quantiles").alias("position", "value"))
        .withColumn("percent", F.get(F.lit(list(percents)), "position"))
        .select("trade_date", "feature", "percent", "value_count", "value")
    )
