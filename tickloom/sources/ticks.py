"""Ingest the nested tick feed and JSON messages into the store's tick table, and query the store.

The feed contains duplicate rows, and corrects a tick by resending it with the same instrument and event time. The last
version to arrive wins. Versions are deduplicated by keeping the first row of a window. Spark applies that limit both
before and after the shuffle, so a key with many versions does not cause task skew.

The store is a directory of Parquet tables partitioned by UTC day. Ticks are also partitioned by hour to limit how much
an upsert rewrites. Streams avoid an upsert per batch by appending to the table's pending area, which
``read_tick_table`` merges on read and which is compacted once per hour. Each table supports one writer at a time.
Rows are clustered by symbol within each file, so reading one symbol's history skips most row groups.
"""

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.columns import (
    DAY,
    HOUR,
    SECOND,
    validate_feature_columns,
    utc_date,
)
from tickloom.operators.timelines import SliceConfig, plan_slices
from tickloom.schemas import (
    EVENT_TIME_COLUMNS,
    FEATURE_ROW_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    FEED_TICK_SCHEMA,
    INSTRUMENT_SCHEMA,
    INSTRUMENT_DUMP_SCHEMA,
    PAPER_TRADE_SCHEMA,
    SIGNAL_SCHEMA,
    TICK_SCHEMA,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.instruments import join_instrument_master
from tickloom.sources.storage import (
    create_partition,
    create_table,
    resolve_hadoop_path,
    list_paths,
    prepare_checkpoint_dir,
    create_scratch_dir,
)

# Session option for the maximum rows per row group in the tick and feature tables, and its default.
ROW_GROUP_OPTION = "spark.tickloom.rowGroupRows"
DEFAULT_ROW_GROUP_ROWS = "30000"

STORE_TABLE_SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "features": FEATURE_ROW_SCHEMA,
    "signals": SIGNAL_SCHEMA,
    "instruments": INSTRUMENT_SCHEMA,
    "paper_trades": PAPER_TRADE_SCHEMA,
}

# Upserts also store each tick's position in the feed or in its message. This breaks ties between versions with the
# same arrival time, regardless of how often or in what order they are loaded.
TICK_WITH_IDS_SCHEMA = StructType(
    [
        *TICK_SCHEMA,
        StructField("tick_id", LongType()),
        StructField("message_id", LongType()),
        StructField("tick_no", IntegerType()),
    ]
)

# Sort keys for deduplicating tick versions; the highest wins. Loaded history has no IDs, so any feed tick takes
# precedence over it.
ARRIVAL_PRECEDENCE = [
    "coalesce(tick_id, message_id) IS NOT NULL",
    "received_at",
    "tick_id",
    "message_id",
    "tick_no",
    "freshness",
]

# Freshness levels in ascending order: backup copies of stored rows, stored rows, and new rows.
COPIED, STORED, NEW = range(3)

# The pending area is two tables nested in the tick table, both partitioned by ``part``: ticks awaiting a merge, and a
# marker row for each part that an interrupted run left behind and a later run merged.
PENDING_PARTS = "_pending/ticks"
MERGED_PARTS = "_pending/merged"
PENDING_TICK_SCHEMA = StructType(
    [
        *TICK_WITH_IDS_SCHEMA,
        StructField("day", DateType()),
        StructField("hour", IntegerType()),
        StructField("freshness", IntegerType()),
    ]
)

# Messages land as JSON Lines files, one message per line.
MESSAGE_LINE_SCHEMA = StructType(
    [*FEED_MESSAGE_SCHEMA, StructField("damaged_line", StringType())]
)
MESSAGE_FILE_OPTIONS = {
    "format": "json",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "damaged_line",
}

# Tick timestamps in messages are epoch values. Values below this limit are seconds; all others are nanoseconds, which
# exceed the precision of a double.
EPOCH_SECONDS_LIMIT = 10**12
_EPOCH_EXPONENT_PATTERN = r'("(?:exchange_timestamp|last_trade_time)"\s*:\s*)((?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d+)'
MESSAGE_TICK_SCHEMA = StructType(
    [
        (
            StructField(field.name, DecimalType(38, 18))
            if field.name in EVENT_TIME_COLUMNS
            else field
        )
        for field in FEED_TICK_SCHEMA
        if field.name not in ("tick_id", "received_at")
    ]
)


def flatten_ticks(ticks: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Flatten nested ticks to ``keep_cols`` plus the tick table's numeric columns, which default to 0 if missing."""
    numeric_cols = {
        "instrument_token": "instrument_token",
        "last_price": "last_price",
        "last_quantity": "last_quantity",
        "average_price": "average_price",
        "volume": "volume",
        "buy_quantity": "buy_quantity",
        "sell_quantity": "sell_quantity",
        "open": "ohlc.open",
        "high": "ohlc.high",
        "low": "ohlc.low",
        "close": "ohlc.close",
        "change": "change",
        "open_interest": "oi",
        "oi_day_high": "oi_day_high",
        "oi_day_low": "oi_day_low",
    }
    for prefix, side in (("bid", "depth.buy"), ("ask", "depth.sell")):
        for position in range(5):
            level = F.get(side, position)
            numeric_cols[f"{prefix}{position + 1}_price"] = level["price"]
            numeric_cols[f"{prefix}{position + 1}_qty"] = level["quantity"]
    zero = F.lit(0)
    return ticks.select(
        *keep_cols,
        *(
            F.coalesce(source, zero).alias(name)
            for name, source in numeric_cols.items()
        ),
    )


def get_latest_tick_versions(feed: DataFrame) -> DataFrame:
    """Return the latest tick version per instrument and event time, dropping ticks without an instrument token.

    Adds the event time as ``ts``. Null prices, volumes and open interest are filled with 0.
    """
    dedup_window = Window.partitionBy("ts", "instrument_token").orderBy(
        F.desc("received_at"), F.desc("tick_id")
    )
    return (
        feed.filter(F.col("instrument_token") != 0)
        .fillna(0, ["last_price", "volume", "oi"])
        .withColumn("ts", F.coalesce(*EVENT_TIME_COLUMNS))
        .withColumn("version", F.row_number().over(dedup_window))
        .filter(F.col("version") == 1)
        .drop("version")
    )


def tick_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every distinct tick, including corrected versions, with five order book levels per side."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    flat = flatten_ticks(
        feed.withColumn("ts", F.coalesce(*EVENT_TIME_COLUMNS)),
        ["tick_id", "ts", "received_at"],
    )
    # On rows this wide, a window deduplicates faster than an aggregate over every column.
    row_num = F.row_number().over(Window.partitionBy("tick_id").orderBy("received_at"))
    return (
        flat.withColumn("copy_no", row_num)
        .filter(F.col("copy_no") == 1)
        .drop("copy_no")
    )


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick version per instrument and event time, with version and delivery counts."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    version_cols = ["tick_id", "received_at", "last_price", "volume", "oi"]
    arrival_order = F.struct("received_at", "tick_id")
    return (
        feed.fillna(0, "instrument_token")
        .groupBy(
            F.coalesce(*EVENT_TIME_COLUMNS).alias("ts"),
            "instrument_token",
            *version_cols,
        )
        .count()
        .groupBy("ts", "instrument_token")
        .agg(
            F.max_by(F.struct(version_cols), arrival_order).alias("winner"),
            F.min_by("last_price", arrival_order).alias("first_price"),
            F.count("*").alias("versions"),
            F.sum("count").alias("deliveries"),
        )
        .select(
            "instrument_token",
            "ts",
            "winner.*",
            "first_price",
            "versions",
            "deliveries",
        )
    )


def tick_enrich(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich each distinct tick with symbol, underlying, type, strike, expiry and lot size as of its arrival day."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )

    feed = feed.fillna(0, "instrument_token").withColumn(
        "ts", F.coalesce(*EVENT_TIME_COLUMNS)
    )
    ticks = feed.select(
        "tick_id", "ts", "received_at", "instrument_token", "trading_symbol"
    ).distinct()
    return join_instrument_master(ticks, dump, plan_slices(feed), counted=feed).select(
        "tick_id",
        "instrument_token",
        "listed",
        "trading_symbol",
        F.lit(settings.exchange).alias("exchange"),
        "name",
        "instrument_type",
        "strike",
        "expiry",
        "lot_size",
    )


def tick_buffer_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each instrument's last 600 ticks, numbered oldest first, to warm-start the feature engine."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    instrument_window = Window.partitionBy("instrument_token")
    age_micros = F.unix_micros(F.max("ts").over(instrument_window)) - F.unix_micros(
        "ts"
    )
    return (
        get_latest_tick_versions(feed)
        .withColumn(
            "recency", F.row_number().over(instrument_window.orderBy(F.desc("ts")))
        )
        .filter(F.col("recency") <= settings.history_ticks)
        .select(
            "instrument_token",
            "ts",
            F.row_number().over(instrument_window.orderBy("ts")).alias("slot"),
            F.count("*").over(instrument_window).cast("int").alias("buffer_size"),
            "last_price",
            "volume",
            "oi",
            (age_micros <= settings.recent_seconds * SECOND).alias("within_30s"),
        )
    )


def tick_partition_columns(ts_col: str = "ts") -> dict[str, Column]:
    """Return the ``day`` and ``hour`` partition columns derived from ``ts_col``."""
    return {
        "day": utc_date(ts_col),
        "hour": (F.pmod(F.unix_micros(ts_col), F.lit(DAY)) / HOUR).cast("int"),
    }


def clustered_writer(
    rows: DataFrame, partition_cols: list[str], slices: SliceConfig | None = None
) -> DataFrameWriter:
    """Return a writer that sorts files by symbol and time, with small row groups that each hold few symbols.

    With ``slices``, rows are first rebalanced by time, which limits the file count and spreads busy days across tasks.
    """
    if slices is not None:
        with_span = rows.withColumn(
            "span", F.floor(F.unix_micros("ts") / slices.file_span)
        )
        rows = with_span.hint("rebalance", "span").drop("span")
    row_group_limit = rows.sparkSession.conf.get(
        ROW_GROUP_OPTION, DEFAULT_ROW_GROUP_ROWS
    )
    writer = rows.sortWithinPartitions(
        *partition_cols, "trading_symbol", "ts"
    ).write.partitionBy(partition_cols)
    return writer.option("parquet.block.row.count.limit", row_group_limit)


def _to_pending_ticks(ticks: DataFrame, freshness: int) -> DataFrame:
    """Conform flat ticks to ``PENDING_TICK_SCHEMA``, preserving an existing ``freshness`` column."""
    defaults = {
        field.name: F.lit(None).cast(field.dataType) for field in TICK_WITH_IDS_SCHEMA
    } | {"freshness": F.lit(freshness)}
    missing_cols = {
        name: default for name, default in defaults.items() if name not in ticks.columns
    }
    return ticks.withColumns(missing_cols | tick_partition_columns()).select(
        PENDING_TICK_SCHEMA.names
    )


def append_pending_ticks(
    ticks: DataFrame, table: str, part: str, freshness: int = NEW
) -> str:
    """Append flat ``ticks`` to a pending ``part`` of the tick table and return that part's directory."""
    part_dir = f"{table}/{PENDING_PARTS}/part={part}"
    _to_pending_ticks(ticks, freshness).write.mode("append").parquet(part_dir)
    return part_dir


def upsert_ticks(
    ticks: DataFrame, table: str, precedence: list[str], slices: SliceConfig
) -> None:
    """Upsert flat ``ticks`` into the tick table, keeping the highest ``precedence`` per instrument and ``ts``.

    ``precedence`` may include ``freshness``, which is higher for new rows than for stored ones. Only the affected hour
    partitions are read and rewritten. Pending ticks are ignored, so merge those first.

    Partition overwrite is not atomic: Spark deletes a partition before moving the new one in. The affected rows are
    therefore backed up to the pending area, and the backup is deleted once the write succeeds. If a run is
    interrupted, readers get the missing keys from the backup until the next merge restores them.
    """
    spark = ticks.sparkSession
    versions = _to_pending_ticks(ticks, NEW)
    hours = versions.select("day", "hour").distinct().collect()
    affected_dirs = [
        hour_dir
        for day, hour in hours
        for hour_dir in list_paths(spark, f"{table}/day={day}/hour={hour}")
    ]
    if affected_dirs:
        stored = spark.read.schema(TICK_WITH_IDS_SCHEMA).parquet(*affected_dirs)
        backup_dir = append_pending_ticks(
            stored, table, f"copy-{uuid.uuid4().hex}", COPIED
        )
        versions = versions.union(
            _to_pending_ticks(
                spark.read.schema(TICK_WITH_IDS_SCHEMA).parquet(backup_dir), STORED
            )
        )

    dedup_window = Window.partitionBy("ts", "instrument_token").orderBy(
        *(F.expr(expr).desc() for expr in precedence)
    )
    deduped = versions.withColumn("version", F.row_number().over(dedup_window)).filter(
        F.col("version") == 1
    )
    writer = clustered_writer(
        deduped.drop("version", "freshness"), ["day", "hour"], slices
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)

    if affected_dirs:
        file_system, path = resolve_hadoop_path(spark, backup_dir)
        file_system.delete(path, True)


def list_pending_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a mapping of name to directory for the parts not yet merged into the tick table."""
    pending, merged = (
        {
            part_dir.rpartition("=")[2]: part_dir
            for part_dir in list_paths(spark, f"{table}/{subdir}/part=*")
        }
        for subdir in (PENDING_PARTS, MERGED_PARTS)
    )
    return {part: part_dir for part, part_dir in pending.items() if part not in merged}


def mark_merged(spark: SparkSession, table: str, part: str) -> None:
    """Mark a pending ``part`` as merged so that readers of the tick table skip it."""
    marker = spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias("merged_at")
    )
    marker.write.mode("append").parquet(f"{table}/{MERGED_PARTS}/part={part}")


def merge_pending_ticks(
    spark: SparkSession, table: str, run_id: str | None = None
) -> None:
    """Upsert all pending ticks into the tick table. Safe to retry after a failure.

    Parts from the caller's own ``run_id`` are then deleted. Parts left by an interrupted run are marked as merged.
    """
    if parts := list_pending_parts(spark, table):
        pending = spark.read.schema(PENDING_TICK_SCHEMA).parquet(*parts.values())
        upsert_ticks(pending, table, ARRIVAL_PRECEDENCE, plan_slices(pending))
    for part, part_dir in parts.items():
        if run_id and part.startswith(run_id):
            file_system, path = resolve_hadoop_path(spark, part_dir)
            file_system.delete(path, True)
        else:
            mark_merged(spark, table, part)


def current_ticks_sql(stored: str, pending: str) -> str:
    """Build a query that merges the ``stored`` and ``pending`` relations into one tick per key.

    Only hours with pending ticks are shuffled. There are at most 24 per day, so they are safe to broadcast.
    """
    columns = ", ".join(f"`{name}`" for name in [*TICK_WITH_IDS_SCHEMA.names, "day"])
    return f"""
        WITH hours AS (SELECT DISTINCT day, hour FROM {pending}),
        versions AS (
            SELECT {columns}, freshness FROM {pending}
            UNION ALL
            SELECT /*+ BROADCAST(hours) */ {columns}, {STORED} FROM {stored} LEFT SEMI JOIN hours USING (day, hour)
        ),
        ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY day, ts, instrument_token ORDER BY {", ".join(f"{expr} DESC" for expr in ARRIVAL_PRECEDENCE)}
            ) AS place
            FROM versions
        )
        SELECT /*+ BROADCAST(hours) */ {columns} FROM {stored} LEFT ANTI JOIN hours USING (day, hour)
        UNION ALL
        SELECT {columns} FROM ranked WHERE place = 1
    """


def read_tick_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current state of a tick table, merging a stream's pending ticks and corrections on read."""
    stored = spark.read.schema(TICK_WITH_IDS_SCHEMA).parquet(table)
    parts = list_pending_parts(spark, table)
    if not parts:
        return stored.drop("hour")
    pending = spark.read.schema(PENDING_TICK_SCHEMA).parquet(*parts.values())
    return spark.sql(
        current_ticks_sql("{stored}", "{pending}"), stored=stored, pending=pending
    )


def read_feature_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a feature table, requiring all feature columns and including the ``tick_id`` that ``FEATURE_KEY`` needs.

    Only the live engine's files have that column, so a schema inferred from one file may miss it. Elsewhere it is null.
    """
    inferred = spark.read.parquet(table)
    validate_feature_columns(inferred)
    schema = StructType(
        [*inferred.drop("tick_id").schema, StructField("tick_id", LongType())]
    )
    return spark.read.schema(schema).parquet(table)


def load_history(history: DataFrame, table: str, of_ticks: bool = False) -> None:
    """Backfill a table with unmodified historical rows, unless its history is already loaded.

    Only missing rows are appended: ticks are matched by key, other rows by multiset difference. An interrupted load
    can therefore be retried, and rows already written by other jobs are preserved.
    """
    spark = history.sparkSession
    file_system, marker_path = resolve_hadoop_path(spark, f"{table}/_HISTORY_LOADED")
    if file_system.exists(marker_path):
        return
    slices = plan_slices(history)
    # A newly created table has a single empty partition.
    if len(list_paths(spark, f"{table}/day=*")) > 1:
        stored = (
            spark.read.schema(history.schema).parquet(table).select(history.columns)
        )
        if of_ticks:
            history = history.join(stored, ["ts", "instrument_token"], "anti").select(
                stored.columns
            )
        else:
            history = history.exceptAll(stored)

    partition_cols = tick_partition_columns() if of_ticks else {"day": utc_date("ts")}
    clustered_writer(
        history.withColumns(partition_cols), list(partition_cols), slices
    ).mode("append").parquet(table)
    file_system.createNewFile(marker_path)


def create_tick_table(spark: SparkSession, table: str) -> None:
    """Create the tick table if it does not exist."""
    create_table(spark, table, TICK_WITH_IDS_SCHEMA, divided_also_by="hour")


def create_store(spark: SparkSession, store_dir: str) -> None:
    """Create any of the store's five tables that do not exist."""
    create_tick_table(spark, f"{store_dir}/ticks")
    for name in STORE_TABLE_SCHEMAS.keys() - {"ticks"}:
        create_table(spark, f"{store_dir}/{name}", STORE_TABLE_SCHEMAS[name])


def load_store(spark: SparkSession, store_dir: str, data_dir: str) -> None:
    """Create the store's tables, merge the ticks that an interrupted run left pending, and load the stored history."""
    create_store(spark, store_dir)
    merge_pending_ticks(spark, f"{store_dir}/ticks")
    for name in ("ticks", "features", "signals"):
        history = spark.read.schema(STORE_TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/stored_{name}.parquet"
        )
        load_history(history, f"{store_dir}/{name}", of_ticks=name == "ticks")


def store_bootstrap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create the store's tables, load the stored history and summarise each table. Safe to run on every startup."""
    store_dir = store_dir or create_scratch_dir(spark, "store")
    load_store(spark, store_dir, data_dir)

    # Rerun table creation so the summary reflects the store after the next startup.
    create_store(spark, store_dir)
    store_summary = None
    for name in STORE_TABLE_SCHEMAS:
        table = spark.read.parquet(f"{store_dir}/{name}")
        table_summary = (
            table.groupBy("day")
            .count()
            .agg(
                F.lit(name).alias("table_name"),
                F.lit(
                    table.drop(
                        "day", "hour", "tick_id", "message_id", "tick_no"
                    ).columns
                ).alias("column_names"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                F.count("*").alias("day_count"),
            )
        )
        store_summary = (
            table_summary
            if store_summary is None
            else store_summary.union(table_summary)
        )
    return store_summary


def tick_store_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the recorded feed into the tick table, for example after an outage, and return the table.

    A recorded tick replaces the stored tick with the same instrument and event time, regardless of arrival time. Ticks
    left pending by a crashed stream count as stored.
    """
    table = f"{store_dir or create_scratch_dir(spark, 'store')}/ticks"
    history = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )

    create_tick_table(spark, table)
    merge_pending_ticks(spark, table)
    load_history(history, table, of_ticks=True)

    timestamped = feed.withColumns(
        {"ts": F.coalesce(*EVENT_TIME_COLUMNS), "exchange": F.lit(settings.exchange)}
    )
    flat = flatten_ticks(
        timestamped, ["ts", "received_at", "tick_id", "trading_symbol", "exchange"]
    )
    slices = plan_slices(flat)
    upsert_ticks(
        join_instrument_master(flat, dump, slices),
        table,
        ["freshness", "received_at", "tick_id"],
        slices,
    )
    return spark.read.schema(TICK_SCHEMA).parquet(table).select(TICK_SCHEMA.names)


def extract_messages(lines: DataFrame, *keep_cols: Column) -> DataFrame:
    """Extract messages from landed ``lines``. A corrupt line gets a null arrival time and its raw text as payload."""
    is_valid = F.col("damaged_line").isNull() & F.col("message_id").isNotNull()
    return lines.select(
        "message_id",
        F.when(is_valid, F.col("received_at")).alias("received_at"),
        F.coalesce("damaged_line", "payload").alias("payload"),
        *keep_cols,
    )


def with_parsed_ticks(messages: DataFrame) -> DataFrame:
    """Parse the payload into a ``ticks`` column, which is null unless the whole payload is a single JSON array.

    The syntax is validated first, then each element and field is cast independently. A value that fails the cast
    becomes null without affecting other ticks.

    Spark would accept a single object in place of an array, and ignore text after the closing bracket. To reject both,
    the payload is parsed as the first of exactly two arrays. The second is a sentinel holding the payload's digest,
    which the payload cannot forge.
    """
    # Quote epochs in scientific notation; otherwise they are read as doubles and lose precision.
    digest = F.md5("payload")
    quoted_payload = F.regexp_replace("payload", _EPOCH_EXPONENT_PATTERN, '$1"$2"')
    wrapped = F.concat(
        F.lit("["),
        quoted_payload,
        F.lit(',[{"trading_symbol":"'),
        digest,
        F.lit('"}]]'),
    )
    # A variant cannot hold an object with duplicate keys, so split such payloads into one JSON string per element.
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    raw_arrays = F.from_json(wrapped, "array<array<string>>", strict_options)
    parsed = F.coalesce(
        F.try_parse_json(wrapped).try_cast(ArrayType(ArrayType(MESSAGE_TICK_SCHEMA))),
        F.transform(
            raw_arrays,
            lambda elements: F.transform(
                elements, lambda text: F.from_json(text, MESSAGE_TICK_SCHEMA)
            ),
        ),
    )

    # Parsing costs more than a shuffle, so repartition first when there are fewer input files than cores.
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if len(messages.inputFiles()) < parallelism:
        messages = messages.repartition(parallelism)
    # The generator makes Spark parse the payload only once, however many filters and columns reference the result.
    exploded = messages.select("*", F.explode_outer(F.array(parsed)).alias("arrays"))
    has_sentinel = (F.size("arrays") == 2) & (
        F.get(F.get("arrays", 1), 0)["trading_symbol"] == digest
    )
    is_readable = has_sentinel & F.col("received_at").isNotNull()
    return exploded.withColumn("ticks", F.when(is_readable, F.get("arrays", 0))).drop(
        "arrays"
    )


def message_status() -> Column:
    """Classify a message as ``ok``, ``empty`` or ``unreadable`` from its parsed ``ticks``."""
    return (
        F.when(F.col("ticks").isNull(), "unreadable")
        .when(F.size("ticks") == 0, "empty")
        .otherwise("ok")
    )


def quarantine_messages(parsed: DataFrame, table: str) -> int:
    """Append unreadable messages not yet in the quarantine ``table``; return the unreadable count in ``parsed``."""
    spark = parsed.sparkSession
    received_at = F.col("received_at")
    rejected = parsed.filter(F.col("ticks").isNull()).select(FEED_MESSAGE_SCHEMA.names)
    count, earliest, latest = rejected.agg(
        F.count("*"), F.min(received_at), F.max(received_at)
    ).first()
    create_partition(spark, table, FEED_MESSAGE_SCHEMA)
    if count:
        existing = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(table)
        existing = existing.filter(
            received_at.between(earliest, latest) | received_at.isNull()
        )
        rejected.subtract(existing).write.mode("append").parquet(table)
    return count


def message_ticks(parsed: DataFrame) -> DataFrame:
    """Explode messages into nested ticks numbered by ``tick_no``, adding the event time and its source and unit."""
    exchange_epoch = F.nullif("exchange_timestamp", F.lit(0))
    trade_epoch = F.nullif("last_trade_time", F.lit(0))
    epoch = F.coalesce(exchange_epoch, trade_epoch)
    in_seconds = epoch < EPOCH_SECONDS_LIMIT
    # Use decimal arithmetic so that timestamps are truncated to microseconds exactly.
    from_seconds = epoch.try_cast("decimal(30,18)") * SECOND
    from_nanoseconds = F.floor(epoch) / 1000
    micros = (
        F.when(in_seconds, F.floor(from_seconds))
        .otherwise(F.floor(from_nanoseconds))
        .try_cast("long")
    )
    source = F.when(exchange_epoch.isNotNull(), "exchange_timestamp").when(
        trade_epoch.isNotNull(), "last_trade_time"
    )
    return (
        parsed.select(
            "message_id", "received_at", F.posexplode("ticks").alias("position", "tick")
        )
        .select(
            "message_id",
            "received_at",
            (F.col("position") + 1).alias("tick_no"),
            "tick.*",
        )
        .withColumns(
            {
                "ts": F.coalesce(F.timestamp_micros(micros), "received_at"),
                "time_source": source.otherwise("received_at"),
                "time_unit": F.when(in_seconds, "seconds").when(
                    epoch.isNotNull(), "nanoseconds"
                ),
            }
        )
    )


def epoch_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the event time of each tick in the JSON messages from epoch seconds, epoch nanoseconds or arrival time."""
    messages = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
        f"{data_dir}/feed_messages.parquet"
    )
    ticks = message_ticks(with_parsed_ticks(messages))
    return ticks.select(
        "message_id", "tick_no", "instrument_token", "ts", "time_source", "time_unit"
    ).distinct()


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's delivery count, parse status, and number of ticks missing a token or a price."""
    messages = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
        f"{data_dir}/feed_messages.parquet"
    )
    ticks = F.col("ticks")
    without_token = F.filter(
        ticks, lambda tick: F.coalesce(tick["instrument_token"], F.lit(0)) == 0
    )
    without_price = F.filter(
        ticks, lambda tick: F.coalesce(tick["last_price"], F.lit(0)) <= 0
    )
    return (
        with_parsed_ticks(messages)
        .select(
            "message_id",
            message_status().alias("status"),
            F.array_size(ticks).cast("long").alias("ticks"),
            F.array_size(without_token).cast("long").alias("without_token"),
            F.array_size(without_price).cast("long").alias("without_price"),
        )
        .fillna(0)
        .groupBy("message_id", "status", "ticks", "without_token", "without_price")
        .agg(F.count("*").alias("deliveries"))
        .select(
            "message_id",
            "deliveries",
            "status",
            "ticks",
            "without_token",
            "without_price",
        )
    )


def message_file_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    messages_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert ticks from landed message files, quarantine unreadable messages, and return the tick table.

    ``messages_dir`` holds JSON Lines files with one message per line. If omitted, the recorded ``feed_messages`` are
    first written in that format. The load is idempotent.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    if messages_dir is None:
        messages_dir = create_scratch_dir(spark, "messages")
        recorded = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
            f"{data_dir}/feed_messages.parquet"
        )
        recorded.write.mode("append").save(messages_dir, **MESSAGE_FILE_OPTIONS)

    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    messages = extract_messages(
        spark.read.load(
            messages_dir, schema=MESSAGE_LINE_SCHEMA, **MESSAGE_FILE_OPTIONS
        )
    )
    is_unreadable = F.col("ticks").isNull()
    prepare_checkpoint_dir(spark)
    parsed = (
        with_parsed_ticks(messages)
        .withColumn("payload", F.when(is_unreadable, F.col("payload")))
        .checkpoint()
    )
    quarantine_messages(parsed, f"{store_dir}/quarantine")

    flat = flatten_ticks(
        message_ticks(parsed),
        ["ts", "received_at", "message_id", "tick_no", "trading_symbol"],
    )
    flat = flat.withColumn("exchange", F.lit(settings.exchange))
    table = f"{store_dir}/ticks"
    create_tick_table(spark, table)
    merge_pending_ticks(spark, table)
    slices = plan_slices(flat)
    upsert_ticks(
        join_instrument_master(flat, dump, slices), table, ARRIVAL_PRECEDENCE, slices
    )
    return spark.read.schema(TICK_SCHEMA).parquet(table).select(TICK_SCHEMA.names)


def message_quarantine(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    messages_dir: str | None = None,
) -> DataFrame:
    """Ingest the message files and return the quarantined messages with their IDs and payloads."""
    store_dir = store_dir or create_scratch_dir(spark, "store")
    message_file_ingest(spark, data_dir, store_dir, messages_dir)
    return spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(f"{store_dir}/quarantine")


def feature_history_scan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime | None = None,
    symbol: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return feature rows from the last ``lookback_hours``, ordered by time and optionally filtered by symbol.

    ``now`` defaults to the latest timestamp in the history. Day partitions before the lookback window are pruned.
    """
    table = f"{store_dir or create_scratch_dir(spark, 'store')}/features"
    history = spark.read.schema(FEATURE_ROW_SCHEMA).parquet(
        f"{data_dir}/stored_features.parquet"
    )
    create_table(spark, table, FEATURE_ROW_SCHEMA)
    load_history(history, table)

    now = now or history.agg(F.max("ts")).first()[0] or datetime.now(UTC)
    since = now.astimezone(UTC) - timedelta(hours=settings.lookback_hours)
    recent = (
        spark.read.schema(FEATURE_ROW_SCHEMA)
        .parquet(table)
        .filter((F.col("day") >= since.date()) & (F.col("ts") > since))
    )
    if symbol is not None:
        recent = recent.filter(F.col("trading_symbol") == symbol)
    return recent.drop("day").orderBy("ts")


def tick_history_scan(
    spark: SparkSession,
    data_dir: str,
    ticks_path: str | None = None,
    now: datetime | None = None,
    symbol: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one symbol's prices and open interest from ``lookback_hours`` before ``now`` onwards, ordered by time.

    ``now`` defaults to the latest stored feature timestamp, and ``symbol`` to the symbol with the most ticks.
    """
    ticks = read_tick_table(spark, ticks_path or f"{data_dir}/stored_ticks.parquet")
    features = spark.read.schema(FEATURE_ROW_SCHEMA).parquet(
        f"{data_dir}/stored_features.parquet"
    )

    now = now or features.agg(F.max("ts")).first()[0]
    since = (
        None
        if now is None
        else now.astimezone(UTC) - timedelta(hours=settings.lookback_hours)
    )
    if symbol is None:
        most_active_symbol = F.min_by(
            "trading_symbol", F.struct(-F.col("count"), "trading_symbol")
        )
        symbol = (
            ticks.groupBy("trading_symbol").count().agg(most_active_symbol).first()[0]
        )
    if since is not None and "day" in ticks.columns:
        ticks = ticks.filter(F.col("day") >= since.date())
    return (
        ticks.filter((F.col("trading_symbol") == symbol) & (F.col("ts") > since))
        .select(
            "ts", "instrument_token", "trading_symbol", "last_price", "open_interest"
        )
        .orderBy("ts")
    )
