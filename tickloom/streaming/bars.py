"""One-minute OHLC bars for charts, recomputed whenever a late or corrected tick changes one.

A bar's high or low cannot be retracted incrementally, so every tick version is kept in a log, from which each batch
rebuilds the bars it affects. Only the log periods for those bars are read. The bars table is partitioned by day and
hour, and only partitions with a changed bar are rewritten.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import DAY, MINUTE, SECOND, utc_date
from tickloom.schemas import EVENT_TIME_COLUMNS, FEED_TICK_SCHEMA
from tickloom.sources.storage import create_table, list_paths, create_scratch_dir
from tickloom.sources.ticks import tick_partition_columns
from tickloom.streaming.feeds import ARRIVAL_ORDER, FileFeed, replay_recording
from tickloom.streaming.state import PERIOD_MICROS, TimeIndexedLog, period_index

log = logging.getLogger(__name__)

# ``top_volume`` is the maximum volume within the bar, stored so that later batches can recompute the day's volumes.
BAR_SCHEMA = (
    "instrument_token long, minute_start timestamp, ticks long, open double, high double, low double, close double, "
    "day_volume long, traded long, open_interest long, top_volume long"
)
BAR_KEY = ["instrument_token", "minute_start"]


def _minute_start() -> Column:
    return F.timestamp_micros(
        F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(MINUTE))
    ).alias("minute_start")


def aggregate_minute_bars(versions: DataFrame) -> DataFrame:
    """Aggregate the latest tick versions by instrument and minute, ignoring those without a positive price.

    A minute with no priced ticks is kept with 0 ``ticks``, so the caller knows to delete its bar.
    """
    dedup_window = Window.partitionBy("ts", "instrument_token").orderBy(
        *map(F.desc, ARRIVAL_ORDER)
    )
    price = F.col("last_price")

    def when_priced(name: str) -> Column:
        return F.when(price > 0, F.col(name))

    return (
        versions.withColumn("version", F.row_number().over(dedup_window))
        .filter(F.col("version") == 1)
        .groupBy("instrument_token", _minute_start())
        .agg(
            F.count(when_priced("ts")).alias("ticks"),
            F.min_by(price, when_priced("ts")).alias("open"),
            F.max(when_priced("last_price")).alias("high"),
            F.min(when_priced("last_price")).alias("low"),
            F.max_by(price, when_priced("ts")).alias("close"),
            F.max_by("oi", F.when(F.col("oi") != 0, when_priced("ts"))).alias(
                "open_interest"
            ),
            F.max(when_priced("volume")).alias("top_volume"),
        )
    )


def merge_rebuilt_bars(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Upsert ``rebuilt`` bars into full days of ``stored`` bars and recompute the volumes.

    Adds ``is_changed``. Each window partition has at most 1,440 rows, one per minute, however active the instrument.
    """
    bars = stored.join(rebuilt, BAR_KEY, "anti").unionByName(
        rebuilt, allowMissingColumns=True
    )
    day_window = Window.partitionBy(
        "instrument_token", utc_date("minute_start")
    ).orderBy("minute_start")
    day_volume = F.greatest("top_volume", "volume_before")
    traded = day_volume - F.coalesce("volume_before", F.lit(0))
    is_unchanged = (
        F.col("day_volume").isNotNull()
        & (F.col("day_volume") == day_volume)
        & (F.col("traded") == traded)
    )
    return (
        bars.withColumn(
            "volume_before",
            F.max("top_volume").over(
                day_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumns(
            {"day_volume": day_volume, "traded": traded, "is_changed": ~is_unchanged}
        )
        .drop("volume_before")
    )


def _replace_changed_hours(bars: DataFrame, table: str) -> None:
    """Overwrite the hour partitions that have a changed bar in the output of ``merge_rebuilt_bars``.

    There are at most 24 partitions per day, so their counts are safe to collect.
    """
    spark = bars.sparkSession
    has_ticks = F.col("ticks") > 0
    partition_key = F.concat_ws("/hour=", "day", "hour")
    bars = bars.withColumns(tick_partition_columns("minute_start"))
    partition_counts = bars.groupBy(partition_key).agg(
        F.count_if(has_ticks), F.count_if("is_changed").alias("changed")
    )
    changed = partition_counts.filter(F.col("changed") > 0).collect()
    (
        bars.filter(
            has_ticks & partition_key.isin([partition for partition, _, _ in changed])
        )
        .drop("is_changed")
        .hint("rebalance", "day", "hour")
        .sortWithinPartitions("day", "hour", *BAR_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "hour")
        .parquet(table)
    )
    # Dynamic overwrite only replaces partitions that receive rows, so clear the now-empty ones explicitly.
    for partition in (
        partition for partition, bar_count, _ in changed if bar_count == 0
    ):
        spark.createDataFrame([], BAR_SCHEMA).limit(0).write.mode("overwrite").parquet(
            f"{table}/day={partition}"
        )
    log.info(
        "%d bars made or repaired, in %d hours",
        sum(row.changed for row in changed),
        len(changed),
    )


def minute_bars_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
) -> DataFrame:
    """Maintain the ``bars`` table of OHLC prices, volume and open interest per instrument and minute.

    Ticks are bucketed by event time and may arrive out of order. Only a tick's latest version counts, and only if it
    has a price. ``day_volume`` is the day's running maximum of cumulative volume, and ``traded`` is its increase since
    the previous bar.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table = f"{store_dir}/bars"
    checkpoint = f"{store_dir}/checkpoints/bars"
    numeric_cols = ["last_price", "volume", "oi"]
    if feed is None:
        recorded = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        projected = recorded.select(
            "tick_id", "instrument_token", *EVENT_TIME_COLUMNS, *numeric_cols
        )
        feed = replay_recording(projected, "received_at", f"{store_dir}/replays/bars")

    tick_stream = (
        feed.stream(spark, FEED_TICK_SCHEMA)
        .filter(F.col("instrument_token") != 0)
        .select(
            "instrument_token",
            F.coalesce(*EVENT_TIME_COLUMNS).alias("ts"),
            *ARRIVAL_ORDER,
            *numeric_cols,
        )
        .fillna(0, numeric_cols)
    )
    micros = F.unix_micros("ts")
    periods_per_day = DAY // PERIOD_MICROS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        periods = batch.persist().agg(F.collect_set(period_index(micros))).first()[0]
        days = {period // periods_per_day for period in periods}
        tick_log = TimeIndexedLog(
            spark, f"{checkpoint}/ticks", tick_stream.schema, micros, batch_id
        )
        if tick_log.is_retry:
            # The previous attempt may have failed between deleting and rewriting a partition, so rebuild whole days.
            periods = [
                day * periods_per_day + period
                for day in days
                for period in range(periods_per_day)
            ]
            versions = tick_log.within(periods).filter(
                period_index(micros).isin(periods)
            )
            partition_dirs = []
        else:
            affected_keys = batch.select("instrument_token", _minute_start()).distinct()
            versions = (
                tick_log.within(periods)
                .select("*", _minute_start())
                .join(affected_keys, BAR_KEY, "semi")
            )
            dates = (
                datetime.fromtimestamp(day * DAY // SECOND, UTC).date() for day in days
            )
            partition_dirs = [
                path
                for date in dates
                for path in list_paths(spark, f"{table}/day={date}/hour=*")
            ]

        rebuilt = aggregate_minute_bars(
            batch.union(versions.select(batch.columns))
        ).persist()
        bars = merge_rebuilt_bars(
            spark.read.schema(BAR_SCHEMA).parquet(*partition_dirs), rebuilt
        )
        bars.write.mode("overwrite").parquet(f"{checkpoint}/newest_bars")
        tick_log.add(batch, min(periods, default=0), max(periods, default=0))
        _replace_changed_hours(
            spark.read.schema(bars.schema).parquet(f"{checkpoint}/newest_bars"), table
        )
        rebuilt.unpersist()
        batch.unpersist()

    create_table(spark, table, BAR_SCHEMA, divided_also_by="hour")
    query = (
        tick_stream.writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
        .start(checkpointLocation=checkpoint)
    )
    query.awaitTermination()
    return (
        spark.read.schema(BAR_SCHEMA).parquet(table).drop("top_volume", "day", "hour")
    )
