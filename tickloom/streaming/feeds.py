"""Shared utilities for streaming jobs: file sources, replay of recorded data, and micro-batch deduplication."""

import logging
import math
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.timelines import MAX_BROADCAST_ROWS, SliceConfig, plan_slices
from tickloom.sources.storage import resolve_hadoop_path, list_paths
from tickloom.streaming.state import PERIOD_MICROS, TimeIndexedLog, period_index

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ["received_at", "tick_id"]

_MIN_FILE_ROWS, _MAX_FILE_ROWS = 16_000, 1_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source whose files land in the same order as their rows.

    Attributes:
        files_per_batch: Maximum number of files per batch. Overrides ``bytes_per_batch`` if set.
        poll_every: Trigger interval, such as "500 milliseconds". If None, the job processes the available files
            and stops.
        set_aside_in: Quarantine directory for out-of-order rows. If unset, such rows fail jobs that require ordering.
        bytes_per_batch: Maximum batch size in bytes. Excess files are deferred to later batches, never dropped. A file
            over the limit gets its own batch.
    """

    folder: str
    files_per_batch: int | None = None
    poll_every: str | None = None
    set_aside_in: str | None = None
    bytes_per_batch: int = 1 << 32

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the landing directory as a rate-limited streaming DataFrame."""
        limit_option = (
            "maxFilesPerTrigger" if self.files_per_batch else "maxBytesPerTrigger"
        )
        reader = spark.readStream.option(
            limit_option, self.files_per_batch or self.bytes_per_batch
        )
        return reader.load(self.folder, format, schema, **options)

    def backlog(
        self, spark: SparkSession, processed_until: datetime | None
    ) -> tuple[int, datetime | None]:
        """Return the number of files modified after ``processed_until`` and the latest modification time of any file.

        Only file metadata is read.
        """
        files = spark.read.format("binaryFile").load(self.folder)
        modified_at = F.col("modificationTime")
        return tuple(
            files.agg(
                F.count_if(modified_at > processed_until), F.max(modified_at)
            ).first()
        )


def landing_time() -> Column:
    """Return the source file's modification time as ``landed_at``, for rows read by ``FileFeed.stream``."""
    return F.col("_metadata.file_modification_time").alias("landed_at")


def replay_recording(
    recorded_df: DataFrame,
    time: str,
    replay_dir: str,
    batches: int = 3,
    format: str = "parquet",
    **options: str,
) -> FileFeed:
    """Write ``recorded_df`` as roughly equal ``batches`` in ``time`` order and return a feed that reads them.

    The files are written to ``replay_dir`` only once, so a restarted stream resumes on the same files.
    """
    spark = recorded_df.sparkSession
    if not list_paths(spark, f"{replay_dir}/*/_LANDED"):
        percentiles = F.lit([i / batches for i in range(1, batches + 1)])
        row_count, upper_bounds = recorded_df.agg(
            F.count("*"), F.percentile_approx(F.unix_micros(time), percentiles)
        ).first()
        boundaries = sorted(set(upper_bounds or []))[:-1]
        batch_index = sum(
            (
                F.when(F.unix_micros(time) > boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            F.lit(0),
        )

        # The stream reads a fixed number of files per trigger, so every batch must have the same file count.
        num_files = 1
        if row_count >= 2 * batches * _MIN_FILE_ROWS:
            batch_sizes = [
                row["count"]
                for row in recorded_df.withColumn("part", batch_index)
                .groupBy("part")
                .count()
                .collect()
            ]
            target_files = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(max(batch_sizes) / _MAX_FILE_ROWS),
            )
            num_files = max(1, min(target_files, min(batch_sizes) // _MIN_FILE_ROWS))

        landing_dir = f"{replay_dir}/{uuid.uuid4().hex}"
        for i in range(len(boundaries) + 1):
            batch_df = recorded_df.filter(batch_index == i).repartition(num_files)
            batch_df.write.option("maxRecordsPerFile", 0).save(
                f"{landing_dir}/batch-{i:05d}", format, **options
            )
        file_system, marker = resolve_hadoop_path(spark, f"{landing_dir}/_LANDED")
        file_system.createNewFile(marker)

    landing_dir = list_paths(spark, f"{replay_dir}/*/_LANDED")[0].removesuffix(
        "/_LANDED"
    )
    return FileFeed(
        f"{landing_dir}/batch-*",
        len(list_paths(spark, f"{landing_dir}/batch-00000/part-*")),
    )


@dataclass(frozen=True)
class Arrivals:
    """The new rows of a micro-batch, deduplicated within the batch and against earlier batches.

    Attributes:
        delivered: The same rows including within-batch duplicates. Reading them requires no shuffle.
        tokens: Distinct instrument tokens, with a broadcast hint if the batch is small enough.
        first, last: Time range of the new rows. If there are none, both are the stream's high-water mark.
        previous: Timestamp of the last row from earlier batches, if any.
        is_retry: Whether an earlier run started this batch and may have written partial output.
    """

    rows: DataFrame
    delivered: DataFrame
    tokens: DataFrame | None
    first: datetime
    last: datetime
    previous: datetime | None
    slices: SliceConfig
    is_retry: bool

    def unpacked_to(self, ticks: DataFrame, tick_count: int) -> "Arrivals":
        """Return a copy with the rows replaced by their unpacked ``ticks``, and tokens and slices recomputed."""
        slices = plan_slices(ticks, time="received_at", row_count=tick_count)
        return replace(
            self,
            rows=ticks,
            delivered=ticks,
            tokens=_select_distinct_tokens(ticks, tick_count),
            slices=slices,
        )


def _select_distinct_tokens(df: DataFrame, row_count: int) -> DataFrame | None:
    if "instrument_token" not in df.columns:
        return None
    tokens = df.select("instrument_token").distinct()
    return F.broadcast(tokens) if row_count <= MAX_BROADCAST_ROWS else tokens


def deduplicate_and_validate_batch(
    batch_df: DataFrame,
    batch_id: int,
    key_log_path: str,
    key_columns: list[str],
    feed: FileFeed,
    ties_in_order: bool = True,
) -> Arrivals:
    """Deduplicate a micro-batch and validate that its remaining rows sort after all earlier batches.

    ``key_columns`` identify a row and define the stream order: a timestamp followed by tie-breakers. If
    ``ties_in_order`` is False, only the timestamp must be non-decreasing. Duplicates are detected using the log at
    ``key_log_path``, to which every batch appends its keys. An in-order batch reads only the previous batch's keys.
    A batch with older rows reads the periods those rows fall in.

    Late rows that are not duplicates are never dropped. They are quarantined if ``feed.set_aside_in`` is set;
    otherwise the batch fails with a ValueError.
    """
    spark = batch_df.sparkSession
    micros = F.unix_micros(key_columns[0])
    row_key = F.struct(micros.alias("micros"), *key_columns[1:])
    stored_key = F.col("key")
    is_seen = F.col("is_seen")
    batch_keys = batch_df.select(row_key.alias("key"))
    key_log = TimeIndexedLog(
        spark, key_log_path, batch_keys.schema, stored_key["micros"], batch_id
    )
    recent_keys = key_log.newest()
    batch_micros = F.when(~is_seen, stored_key["micros"])
    row_count, first_ts, last_ts, last_key = (
        batch_keys.withColumn("is_seen", F.lit(False))
        .union(recent_keys.withColumn("is_seen", F.lit(True)))
        .agg(
            F.count(batch_micros),
            F.min(batch_micros),
            F.max(batch_micros),
            F.max(F.when(is_seen, stored_key)),
        )
        .first()
    )

    new_rows, previous_ts = batch_df, last_key.micros if last_key else None
    if row_count and last_key and first_ts <= previous_ts:
        seen_keys = recent_keys
        if first_ts < previous_ts:
            seen_keys = key_log.within(
                batch_df.filter(micros <= previous_ts)
                .agg(F.collect_set(period_index(micros)))
                .first()[0]
            )
        new_rows = new_rows.join(
            seen_keys.filter(stored_key["micros"].between(first_ts, last_ts)),
            row_key == stored_key,
            "left_anti",
        )
        high_water_mark = F.struct(*map(F.lit, last_key)).cast(
            batch_keys.schema["key"].dataType.simpleString()
        )
        is_late = row_key < high_water_mark if ties_in_order else micros < previous_ts
        in_order_micros = F.when(~is_late, micros)
        late_count, first_ts, last_ts = new_rows.agg(
            F.count_if(is_late), F.min(in_order_micros), F.max(in_order_micros)
        ).first()
        if late_count and feed.set_aside_in is None:
            raise ValueError(
                f"{late_count} rows of batch {batch_id} landed out of order in {feed.folder}. "
                "Give the feed a folder to set them aside in, or start again with a new store."
            )
        if late_count:
            quarantine_path = f"{feed.set_aside_in}/batch_id={batch_id}"
            new_rows.filter(is_late).write.mode("overwrite").parquet(quarantine_path)
            log.warning(
                "%d rows landed out of order, and were set aside in %s",
                late_count,
                quarantine_path,
            )
            new_rows = new_rows.filter(~is_late)
    if first_ts is None:
        first_ts = last_ts = previous_ts or 0

    # Carry forward the keys at the latest timestamp, since the next batch may contain rows with the same timestamp.
    keys_to_log = new_rows.select(row_key.alias("key")).union(
        recent_keys.filter(stored_key["micros"] == last_ts)
    )
    slices = plan_slices(batch_df, time=key_columns[0], row_count=row_count)
    key_log.add(
        keys_to_log.coalesce(slices.tasks),
        first_ts // PERIOD_MICROS,
        last_ts // PERIOD_MICROS,
    )

    first_ts, last_ts, previous_ts = (
        None if n is None else _EPOCH + timedelta(microseconds=n)
        for n in (first_ts, last_ts, previous_ts)
    )
    deduplicated_rows = new_rows.distinct().coalesce(slices.tasks)
    return Arrivals(
        deduplicated_rows,
        new_rows,
        _select_distinct_tokens(batch_df, row_count),
        first_ts,
        last_ts,
        previous_ts,
        slices,
        key_log.is_retry,
    )
