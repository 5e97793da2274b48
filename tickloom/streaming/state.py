"""Parquet-backed state tables that persist streaming state between micro-batches.

Spark's keyed state sends all rows for a key to one task, and this feed is heavily skewed toward a few underlyings or
a single active option. Jobs therefore store their state in Parquet tables instead. Within ``foreachBatch`` they prepend
the state to the new rows and apply the batch transformations, which split hot keys.

A batch never overwrites the state it reads, so a retry after a failure sees the same state and produces the same
rows.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import MINUTE
from tickloom.sources.storage import resolve_hadoop_path, list_paths

BATCHES_PER_SNAPSHOT = 30

# Duration covered by each archive partition of a ``TimeIndexedLog``.
PERIOD_MICROS = 15 * MINUTE

# Session config key for the bucket count of a new ``BucketedState``. Defaults to Spark's default parallelism.
STATE_BUCKETS_OPTION = "spark.tickloom.stateBuckets"
_MAX_DEFAULT_BUCKETS = 1024


def write_batch_metadata(
    spark: SparkSession, table: str, batch_id: int, note: dict
) -> None:
    """Write a small metadata record describing ``table`` after a batch. Only the last two records are retained."""
    file_system, path = resolve_hadoop_path(spark, f"{table}/_note-{batch_id % 2}")
    stream = file_system.create(path, True)
    try:
        stream.writeUTF(json.dumps(note | {"batch_id": batch_id}))
    finally:
        stream.close()


def read_batch_metadata(spark: SparkSession, table: str) -> dict[int, dict]:
    """Return the retained metadata records for ``table``, keyed by batch ID."""
    file_system, pattern = resolve_hadoop_path(spark, f"{table}/_note-?")
    records = []
    for file_status in file_system.globStatus(pattern) or []:
        if file_status.getLen():
            stream = file_system.open(file_status.getPath())
            try:
                records.append(json.loads(stream.readUTF()))
            finally:
                stream.close()
    return {record["batch_id"]: record for record in records}


@dataclass(frozen=True)
class StateFolders:
    """Directories for append-only state: each batch writes its own delta, and every thirtieth writes a full snapshot.

    The directories are reused as a ring buffer, so old state files do not accumulate.

    Attributes:
        before: paths of the latest snapshot and subsequent deltas; empty for the first batch.
        after: output path for the current batch.
        is_snapshot: whether the batch must write the full state instead of a delta.
    """

    before: list[str]
    after: str
    is_snapshot: bool

    @classmethod
    def of_batch(cls, batch_id: int, table: str) -> "StateFolders":
        last_snapshot_id = (
            max(batch_id - 1, 0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        )
        *input_paths, output_path = (
            f"{table}/slot={n % (BATCHES_PER_SNAPSHOT + 1)}"
            for n in range(last_snapshot_id, batch_id + 1)
        )
        return cls(input_paths, output_path, batch_id % BATCHES_PER_SNAPSHOT == 0)


def period_index(micros: Column) -> Column:
    """Return the index of the ``PERIOD_MICROS`` interval containing a timestamp in microseconds."""
    return ((micros - F.pmod(micros, F.lit(PERIOD_MICROS))) / PERIOD_MICROS).cast(
        "long"
    )


class TimeIndexedLog:
    """A batch's view of an append-only log that retains rows indefinitely and supports lookups by time.

    Recent rows are stored in a ring buffer of directories, indexed by the period range each one covers. Every snapshot
    moves closed periods to an archive partitioned by period. A lookup therefore reads only the directories for the
    requested periods, regardless of their age or how long the stream has run. Lookups may return duplicates.

    Attributes:
        is_retry: whether a previous attempt already appended this batch, and so may have written partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        micros: Column,
        batch_id: int,
    ) -> None:
        self._spark = spark
        self._table = table
        self._schema = schema
        self._batch_id = batch_id
        self._period = period_index(micros)
        self._ring = StateFolders.of_batch(batch_id, f"{table}/recent")
        metadata = read_batch_metadata(spark, table)
        self._spans = metadata[batch_id - 1]["spans"] if batch_id else []
        self.is_retry = batch_id in metadata

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def newest(self) -> DataFrame:
        """Read the previous batch's directory, which contains at least the rows that batch appended."""
        return self._read(self._ring.before[-1:])

    def within(self, periods: Collection[int]) -> DataFrame:
        """Read the rows that earlier batches wrote for ``periods``. The result may include rows from other periods."""
        recent_paths = [
            path
            for path, (first, last) in zip(self._ring.before, self._spans, strict=True)
            if any(first <= period <= last for period in periods)
        ]
        archive_listings = (
            list_paths(self._spark, f"{self._table}/archive/period={period}")
            for period in periods
        )
        return self._read(
            recent_paths + [path for listing in archive_listings for path in listing]
        )

    def add(self, rows: DataFrame, first_period: int, last_period: int) -> None:
        """Append ``rows``, which must fall within the given period range. Required for every batch, even if empty."""
        if self.is_retry:
            return
        period_ranges = [*self._spans, [first_period, last_period]]
        if self._ring.is_snapshot and self._spans:
            existing_rows = self._read(self._ring.before)
            open_period = max(last for _, last in self._spans)
            if min(first for first, _ in self._spans) < open_period:
                rows_to_archive = existing_rows.filter(
                    self._period < open_period
                ).withColumn("period", self._period)
                writer = (
                    rows_to_archive.hint("rebalance", "period")
                    .write.mode("append")
                    .partitionBy("period")
                )
                writer.parquet(f"{self._table}/archive")
            rows = rows.union(
                existing_rows.filter(self._period >= open_period)
            ).distinct()
            period_ranges = [
                [min(first_period, open_period), max(last_period, open_period)]
            ]
        rows.write.mode("overwrite").parquet(self._ring.after)
        write_batch_metadata(
            self._spark, self._table, self._batch_id, {"spans": period_ranges}
        )


class BucketedState:
    """Keyed state with a bounded number of rows per key, scoped to the buckets affected by ``batch``.

    Keys are hashed into buckets, and a batch reads and overwrites only the buckets containing its keys. Each bucket
    is double-buffered across two directories, with the active one recorded in the batch metadata. The bucket count is
    fixed by the first batch.
    """

    def __init__(self, table: str, key: str, batch: DataFrame, batch_id: int) -> None:
        self._spark = batch.sparkSession
        self._table = table
        self._key = key
        self._batch_id = batch_id
        if batch_id:
            self._turns = read_batch_metadata(self._spark, table)[batch_id - 1]["turns"]
        else:
            default_bucket_count = min(
                self._spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
            )
            self._turns = [None] * int(
                self._spark.conf.get(STATE_BUCKETS_OPTION, str(default_bucket_count))
            )
        self._bucket = F.pmod(F.xxhash64(key), F.lit(len(self._turns))).cast("int")
        self._touched = batch.agg(F.collect_set(self._bucket)).first()[0]

    def read(self, schema: StructType) -> DataFrame:
        """Read the state for all keys in the affected buckets."""
        populated_buckets = (
            bucket for bucket in self._touched if self._turns[bucket] is not None
        )
        paths = [
            f"{self._table}/bucket={bucket}/turn={self._turns[bucket]}"
            for bucket in populated_buckets
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the affected buckets with ``rows``, which must leave none empty. Required for every batch."""
        active_buffers = list(self._turns)
        for bucket in self._touched:
            active_buffers[bucket] = int(active_buffers[bucket] == 0)
        uses_second_buffer = F.col("bucket").isin(
            [bucket for bucket in self._touched if active_buffers[bucket]]
        )
        (
            rows.withColumn("bucket", self._bucket)
            .withColumn("turn", uses_second_buffer.cast("int"))
            .repartitionById(max(len(self._touched), 1), "bucket")
            .sortWithinPartitions("bucket", "turn", self._key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "turn")
            .parquet(self._table)
        )
        write_batch_metadata(
            self._spark, self._table, self._batch_id, {"turns": active_buffers}
        )
