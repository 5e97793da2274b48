"""Heartbeat reports for both feed connections every 30 seconds, including idle periods and overnight gaps.

Reports are numbered from 1, and report ``n`` is due ``n`` intervals after the first arrival on either connection.
Arrivals are aggregated by the first report that includes them. Each aggregate covers a range of reports, up to but not
including the next aggregate, so an overnight gap takes only one row until the reports are written. Elapsed time bounds
the number of aggregates, and therefore the size of the window partitions.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import SECOND, utc_date
from tickloom.schemas import FEED_MESSAGE_SCHEMA, FEED_TICK_SCHEMA
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.storage import (
    create_table,
    resolve_hadoop_path,
    create_scratch_dir,
)
from tickloom.sources.ticks import MESSAGE_FILE_OPTIONS, MESSAGE_LINE_SCHEMA
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    FileFeed,
    landing_time,
    replay_recording,
)
from tickloom.streaming.state import (
    StateFolders,
    read_batch_metadata,
    write_batch_metadata,
)
from tickloom.streaming.watch import FeedStatus, FeedWatch

REPORT_SCHEMA = "connection string, reported_at timestamp, total_received long, silent_seconds double, connected boolean"

CONNECTIONS = ["ticks", "messages"]

# An arrival count, its ``latest`` arrival time in epoch microseconds, and the first ``report_no`` that includes it.
_ARRIVAL_COUNT_SCHEMA = "connection string, report_no long, arrivals long, latest long"


def _cumulative_arrival_counts(
    arrival_counts: DataFrame, start: int, interval: int
) -> DataFrame:
    """Return the cumulative arrival count and ``next_no`` for each connection and report with new arrivals.

    A row with a null ``report_no`` is assigned to a report by its arrival time. If that report has already been
    written, the row goes to its connection's first unwritten report.
    """
    initial_counts = arrival_counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(CONNECTIONS)), F.lit(1), F.lit(0), F.lit(None)
    )
    report_no_by_time = F.floor((F.col("latest") - start) / interval) + 1
    aggregations = [
        F.sum("arrivals").alias("arrivals"),
        F.max("latest").alias("latest"),
    ]
    connection_window = Window.partitionBy("connection")
    ordered_window = connection_window.orderBy("report_no")
    return (
        arrival_counts.union(initial_counts)
        .groupBy(
            "connection", F.coalesce("report_no", report_no_by_time).alias("due_no")
        )
        .agg(*aggregations, F.max("report_no").alias("open_no"))
        .withColumn(
            "report_no", F.greatest("due_no", F.max("open_no").over(connection_window))
        )
        .groupBy("connection", "report_no")
        .agg(*aggregations)
        .select(
            "connection",
            "report_no",
            F.sum("arrivals").over(ordered_window).alias("arrivals"),
            F.max("latest").over(ordered_window).alias("latest"),
            F.lead("report_no").over(ordered_window).alias("next_no"),
        )
    )


def _build_reports(
    cumulative_counts: DataFrame, end_report_no: Column, start: int, interval: int
) -> DataFrame:
    """Explode each row into reports from ``report_no`` to ``end_report_no`` (exclusive); a null end yields no reports."""
    report_micros = start + F.col("number") * interval
    idle_micros = report_micros - F.col("latest")
    return cumulative_counts.withColumn(
        "number", F.explode(F.sequence("report_no", end_report_no - 1))
    ).select(
        "connection",
        F.timestamp_micros(report_micros).alias("reported_at"),
        F.col("arrivals").alias("total_received"),
        (idle_micros / SECOND).alias("silent_seconds"),
        F.coalesce(idle_micros <= interval, F.lit(False)).alias("connected"),
    )


def feed_heartbeat_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    feed: FileFeed | None = None,
    message_feed: FileFeed | None = None,
    input_ends: bool = False,
    on_status: Callable[[FeedStatus], None] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append a report on the tick and message connections to ``feed_status`` for every 30 seconds of the run.

    Each report contains the number of earlier arrivals (including duplicate and malformed rows), the time since the
    latest one, and whether that is at most 30 seconds. Reports are immutable, so each is written only after its
    connection has delivered a later row. The final reports are deferred to a later run unless ``input_ends`` declares
    that no more files will arrive, which is implied when both feeds are recordings. A late row whose report has already
    been written is counted from the next report onward.

    Alerting is independent of table writes: while the job runs, each connection's total, rate, backlog and idle time
    are logged and passed to ``on_status`` every 30 seconds of wall-clock time.
    """
    input_ends = input_ends or (feed is None and message_feed is None)
    store_dir = store_dir or create_scratch_dir(spark, "store")
    table_path = f"{store_dir}/feed_status"
    checkpoint_dir = f"{store_dir}/checkpoints/feed_status"
    if feed is None:
        recording = spark.read.schema(FEED_TICK_SCHEMA).parquet(
            f"{data_dir}/feed_ticks.parquet"
        )
        feed = replay_recording(
            recording.select(ARRIVAL_ORDER),
            "received_at",
            f"{store_dir}/replays/tick_arrivals",
        )
    if message_feed is None:
        recording = (
            spark.read.schema(FEED_MESSAGE_SCHEMA)
            .parquet(f"{data_dir}/feed_messages.parquet")
            .drop("payload")
        )
        message_feed = replay_recording(
            recording,
            "received_at",
            f"{store_dir}/replays/message_arrivals",
            **MESSAGE_FILE_OPTIONS,
        )

    streams = feed.stream(spark, FEED_TICK_SCHEMA), message_feed.stream(
        spark, MESSAGE_LINE_SCHEMA, **MESSAGE_FILE_OPTIONS
    )
    ticks, messages = (
        stream.select(
            F.lit(name).alias("connection"),
            F.unix_micros("received_at").alias("latest"),
            landing_time(),
        )
        for name, stream in zip(CONNECTIONS, streams)
    )
    interval = settings.stats_seconds * SECOND
    state_dir = f"{checkpoint_dir}/tallies"
    file_system, end_marker = resolve_hadoop_path(spark, f"{checkpoint_dir}/_ENDED")
    monitor = FeedWatch(
        spark,
        dict(zip(CONNECTIONS, (feed, message_feed))),
        settings.stats_seconds,
        on_status,
    )

    def load_previous_state(batch_id: int) -> tuple[DataFrame, dict[str, dict]]:
        """Load the pending counts, plus the ``first`` arrival, ``total`` and last landing time of each connection seen."""
        state_paths = StateFolders.of_batch(batch_id, state_dir).before[-1:]
        progress = (
            read_batch_metadata(spark, state_dir)[batch_id - 1]["progress"]
            if batch_id
            else {}
        )
        return spark.read.schema(_ARRIVAL_COUNT_SCHEMA).parquet(*state_paths), progress

    def count_processed_batches() -> int:
        return max(read_batch_metadata(spark, state_dir), default=-1) + 1

    def write_reports(reports: DataFrame, batch_id: int) -> None:
        output_df = reports.withColumns(
            {"day": utc_date("reported_at"), "batch_id": F.lit(batch_id)}
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch_id").parquet(table_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if file_system.exists(end_marker):
            raise ValueError(
                "Files have landed after the declared end of the input, and could change written reports"
            )
        (pending_counts, progress), is_retry = (
            load_previous_state(batch_id),
            batch_id < count_processed_batches(),
        )
        batch_counts = (
            batch.dropna(subset="latest")
            .groupBy("connection", "latest")
            .agg(F.count("*").alias("arrivals"), F.max("landed_at").alias("landed_at"))
            .persist()
        )
        summaries = batch_counts.groupBy("connection").agg(
            F.min("latest"), F.sum("arrivals"), F.max("landed_at")
        )
        for connection, first_arrival, count, landed_at in summaries.collect():
            monitor.count(connection, 0 if is_retry else count, landed_at)
            previous = progress.get(connection, {"first": first_arrival, "total": 0})
            progress[connection] = previous | {
                "total": previous["total"] + count,
                "landed": landed_at.timestamp(),
            }

        arrival_counts = pending_counts.unionByName(
            batch_counts.drop("landed_at"), allowMissingColumns=True
        )
        # Report times can only be determined once both connections have delivered data.
        if len(progress) == len(CONNECTIONS):
            start = min(stats["first"] for stats in progress.values())
            cumulative_counts = _cumulative_arrival_counts(
                arrival_counts, start, interval
            )
            write_reports(
                _build_reports(cumulative_counts, F.col("next_no"), start, interval),
                batch_id,
            )
            arrival_counts = cumulative_counts.filter(F.col("next_no").isNull()).drop(
                "next_no"
            )
        arrival_counts.write.mode("overwrite").parquet(
            StateFolders.of_batch(batch_id, state_dir).after
        )
        write_batch_metadata(spark, state_dir, batch_id, {"progress": progress})
        batch_counts.unpersist()

    for connection, saved_stats in load_previous_state(count_processed_batches())[
        1
    ].items():
        monitor.resume(
            connection,
            saved_stats["total"],
            datetime.fromtimestamp(saved_stats["landed"], UTC),
        )
    create_table(spark, table_path, REPORT_SCHEMA, divided_also_by="batch_id")
    writer = (
        ticks.union(messages)
        .writeStream.foreachBatch(process_batch)
        .trigger(**feed.trigger)
    )
    with monitor.reporting_on(writer.start(checkpointLocation=checkpoint_dir)) as query:
        query.awaitTermination()

    pending_counts, progress = load_previous_state(count_processed_batches())
    if input_ends and progress:
        file_system.createNewFile(end_marker)
        start = min(stats["first"] for stats in progress.values())
        cumulative_counts = _cumulative_arrival_counts(pending_counts, start, interval)
        end_report_no = F.coalesce(
            "next_no", F.lit(cumulative_counts.agg(F.max("report_no")).first()[0] + 1)
        )
        write_reports(
            _build_reports(cumulative_counts, end_report_no, start, interval),
            count_processed_batches(),
        )
    return spark.read.schema(REPORT_SCHEMA).parquet(table_path).drop("day", "batch_id")
