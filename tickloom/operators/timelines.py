"""Skew-resistant window operators that stay parallel when one instrument or underlying holds a third of the rows.

A standard window sends all rows of a key to one task. These operators split a skewed key into time slices and group
the slices into segments of bounded size. Each segment is aggregated, and a window over the small set of aggregates
supplies the state from preceding segments. Slicing affects only performance, never results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import HOUR, MINUTE, SECOND
from tickloom.schemas import FEATURE_KEY
from tickloom.sources.storage import prepare_checkpoint_dir

# Session config key and default for the number of rows that one task can sort efficiently.
TASK_ROWS_OPTION = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = "200000"

# A narrow table is broadcast only after a count confirms that it has at most this many rows.
MAX_BROADCAST_ROWS = 500_000

_MIN_ROWS_PER_TASK = 4_000
_SLICE_WIDTHS = [
    SECOND,
    5 * SECOND,
    20 * SECOND,
    MINUTE,
    2 * MINUTE,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
]

# Limits the partition size of windows over one key's slices.
_MAX_SLICES = 2_000_000

# Maximum number of 64-bit words in the duplicate-key bitmap, which limits its broadcast size.
_BITMAP_WORDS = 500_000


@dataclass(frozen=True)
class SliceConfig:
    """Time slicing and parallelism settings for a table.

    Attributes:
        width: the length of a time slice in microseconds; None disables slicing.
        segment_rows: the target row count of a segment, a unit of work made of consecutive slices.
        tasks: the number of tasks. Spark sizes tasks by bytes, which underestimates window and Python costs.
    """

    width: int | None
    segment_rows: int
    tasks: int

    @property
    def file_span(self) -> int:
        """The time interval used to repartition rows for writing, so a high-volume day is written by many tasks."""
        return self.width or 15 * MINUTE


def plan_slices(
    *dfs: DataFrame, time: Column | str = "ts", row_count: int | None = None
) -> SliceConfig:
    """Profile the union of ``dfs`` and choose a slice width at which the largest slice fits in one segment.

    Inputs that fit in one task cannot contain an oversized key, so they skip slicing and its extra passes. Otherwise,
    target about eight segments per core, each sized between 1/8 and 25 times the configured rows per task.
    """
    spark = dfs[0].sparkSession
    task_rows = int(spark.conf.get(TASK_ROWS_OPTION, DEFAULT_TASK_ROWS))
    cores = spark.sparkContext.defaultParallelism
    timestamps_df = reduce(
        DataFrame.union, (df.select(F.unix_micros(time).alias("instant")) for df in dfs)
    )
    if row_count is None:
        row_count = timestamps_df.count()
    if row_count <= task_rows:
        return SliceConfig(
            None, task_rows, min(cores, 2 + row_count // _MIN_ROWS_PER_TASK)
        )

    segment_rows = min(max(row_count // (8 * cores), task_rows // 8, 1), 25 * task_rows)
    num_tasks = max(3 * cores, row_count // (4 * segment_rows))

    def collect_width_stats(counts_df: DataFrame) -> list[Row]:
        return sorted(
            counts_df.groupBy(F.floor(F.col("instant") / SECOND).alias("second"))
            .agg(F.sum("rows").alias("rows"))
            .withColumn("width", F.explode(F.lit(_SLICE_WIDTHS)))
            .groupBy("width", F.floor(F.col("second") * SECOND / F.col("width")))
            .agg(F.sum("rows").alias("rows"))
            .groupBy("width")
            .agg(F.count("*").alias("slices"), F.max("rows").alias("largest"))
            .collect()
        )

    width_stats = collect_width_stats(timestamps_df.withColumn("rows", F.lit(1)))
    if width_stats[0].largest > segment_rows:
        # No width can split an oversized group at one timestamp (e.g. duplicates), so it must not shrink all slices.
        effective_count = F.when(F.count("*") <= segment_rows, F.count("*")).otherwise(
            1
        )
        width_stats = collect_width_stats(
            timestamps_df.groupBy("instant").agg(effective_count.alias("rows"))
        )
    fallback_width = max(
        SECOND * segment_rows // width_stats[0].largest,
        SECOND * width_stats[0].slices // _MAX_SLICES,
        1,
    )
    width = max(
        (stats.width for stats in width_stats if stats.largest <= segment_rows),
        default=fallback_width,
    )
    return SliceConfig(width, segment_rows, num_tasks)


def deduplicate_by_key(
    rows: DataFrame,
    key: list[str],
    slices: SliceConfig,
    deduplicate_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per ``key``, selected by ``deduplicate_fn`` if given and arbitrarily otherwise.

    For large tables, duplicates are detected by shuffling only key hashes and recording the repeated ones in a bitmap.
    Rows whose bit is unset are unique and skip the shuffle. False positives only cost extra deduplication work.
    ``rows`` is scanned three times, so it should be file-backed.
    """
    deduplicate_fn = deduplicate_fn or (lambda df: df.dropDuplicates(key))
    if slices.width is None:
        return deduplicate_fn(rows)

    def get_bitmap_position(key_hash: Column) -> tuple[Column, Column]:
        return F.pmod(
            F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)
        ), key_hash.bitwiseAND(63).cast("int")

    prepare_checkpoint_dir(rows.sparkSession)
    word_idx, bit_idx = get_bitmap_position(F.col("digest"))
    bitmap_df = (
        rows.groupBy(F.xxhash64(*key).alias("digest"))
        .count()
        .filter(F.col("count") > 1)
        .groupBy(word_idx.alias("bitmap_word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
            ).alias("bitmap_bits")
        )
        .checkpoint()
    )
    word_idx, bit_idx = get_bitmap_position(F.xxhash64(*key))
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_idx == F.col("bitmap_word"), "left"
    )
    candidate_flag = F.bit_get(F.coalesce("bitmap_bits", F.lit(0)), bit_idx)
    unique_df, candidates_df = (
        joined_df.filter(candidate_flag == value).select(rows.columns)
        for value in (0, 1)
    )
    return unique_df.unionByName(deduplicate_fn(candidates_df))


def find_skewed_keys(
    rows: DataFrame, keys: list[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or None if there are none.

    The join key is a ``timeline`` struct, so null fields compare equal. The result is counted and broadcast if small.
    """
    prepare_checkpoint_dir(rows.sparkSession)
    skewed_keys_df = (
        rows.groupBy(keys)
        .count()
        .filter(F.col("count") > max_rows)
        .select(F.struct(*keys).alias("timeline"))
        .checkpoint()
    )
    skewed_key_count = skewed_keys_df.count()
    if skewed_key_count == 0:
        return None
    return (
        F.broadcast(skewed_keys_df)
        if skewed_key_count <= MAX_BROADCAST_ROWS
        else skewed_keys_df
    )


def with_segments(
    rows: DataFrame,
    keys: list[str],
    lookback: int,
    slices: SliceConfig,
    counted: DataFrame | None = None,
    time: str = "ts",
) -> DataFrame:
    """Split each key's rows into overlapping segments that include the ``lookback`` preceding rows by ``time``.

    Adds ``segment`` and ``borrowed``, which flags overlap rows copied from earlier segments. Partition windows by the
    keys and the segment, then drop the overlap rows. Slices are assigned to segments by cumulative row count, so
    time gaps have no effect. A key that fits in one segment is not sliced. Null is treated as a regular key value.

    ``counted`` optionally supplies the same rows' keys and timestamps from a source that is cheap to scan. Without it,
    ``rows`` is checkpointed to avoid recomputation, so pass only the required columns.
    """
    if slices.width is None:
        return rows.withColumns({"segment": F.lit(0), "borrowed": F.lit(False)})

    slice_cols = {
        "timeline": F.struct(*keys),
        "slice": F.floor(F.unix_micros(time) / slices.width),
    }
    segment_rows = max(slices.segment_rows, lookback)
    end_offset = F.col("end")
    prepare_checkpoint_dir(rows.sparkSession)
    if counted is None:
        rows = counted = rows.checkpoint()
    skewed_keys_df = find_skewed_keys(counted, keys, segment_rows)
    if skewed_keys_df is None:
        # Avoid a literal: Spark drops it from window keys but not from repartition keys, causing a second shuffle.
        non_literal_zero = F.coalesce(F.unix_micros(time) * 0, F.lit(0))
        return rows.withColumns({"segment": non_literal_zero, "borrowed": F.lit(False)})

    segment_map_df = (
        counted.withColumns(slice_cols)
        .join(skewed_keys_df, "timeline", "left_semi")
        .groupBy(*slice_cols)
        .count()
        .withColumn(
            "end", F.sum("count").over(Window.partitionBy("timeline").orderBy("slice"))
        )
        .filter(end_offset + lookback >= segment_rows)
        .select(
            *slice_cols,
            F.floor((end_offset - F.col("count")) / segment_rows).alias("home"),
            F.sequence(
                F.floor(end_offset / segment_rows),
                F.floor((end_offset + lookback) / segment_rows),
            ).alias("borrowers"),
        )
        .checkpoint()
    )
    if segment_map_df.count() <= MAX_BROADCAST_ROWS:
        segment_map_df = F.broadcast(segment_map_df)

    base_segment = F.coalesce("home", F.lit(0))
    return (
        rows.withColumns(slice_cols)
        .join(segment_map_df, list(slice_cols), "left")
        .withColumn(
            "segment",
            F.explode(
                F.coalesce(
                    F.array_union(F.array(base_segment), "borrowers"),
                    F.array(base_segment),
                )
            ),
        )
        .select(
            *rows.columns,
            "segment",
            (F.col("segment") != base_segment).alias("borrowed"),
        )
    )


def partition_by_segment(
    rows: DataFrame,
    keys: list[str],
    lookback: int,
    slices: SliceConfig,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``with_segments`` and repartition so that windows over a segment need no further shuffle."""
    partition_cols = keys if slices.width is None else [*keys, "segment"]
    return with_segments(rows, keys, lookback, slices, counted).repartition(
        slices.tasks, *partition_cols
    )


def with_running_max(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: list[str],
    order: list[str],
    slices: SliceConfig,
) -> DataFrame:
    """Add ``output_col`` with the running maximum of ``value`` per key, including the current row.

    ``order`` must start with a non-null timestamp. Each segment of a skewed key after the first gets a seed row with
    a null timestamp, which sorts first and holds the maximum of the preceding segments.
    """
    time_col, partition_cols = order[0], list(keys)
    values_df = rows.withColumn(output_col, value)
    if slices.width is not None:
        partition_cols.append("segment")
        values_df = (
            with_segments(values_df, keys, 0, slices, time=time_col)
            .filter(~F.col("borrowed"))
            .drop("borrowed")
        )
        preceding_window = (
            Window.partitionBy(keys)
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_max_df = values_df.groupBy(partition_cols).agg(
            F.max(output_col).alias(output_col)
        )
        seed_df = segment_max_df.withColumn(
            output_col, F.max(output_col).over(preceding_window)
        ).filter(F.col(output_col).isNotNull())
        values_df = values_df.unionByName(seed_df, allowMissingColumns=True)

    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values_df.repartition(slices.tasks, *partition_cols)
        .withColumn(output_col, F.max(output_col).over(running_window))
        .filter(F.col(time_col).isNotNull())
        .drop("segment")
    )


def with_row_numbers(
    rows: DataFrame,
    output_col: str,
    keys: list[str],
    order: list[str],
    slices: SliceConfig,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each key. ``keys`` must be non-null.

    Large tables are range-partitioned by ``keys`` and ``order``, which also splits rows that share a timestamp. The
    result is the row number within the partition plus the key's row count in the preceding partitions.
    """
    if slices.width is None:
        return rows.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(keys).orderBy(order)).cast("long"),
        )

    # Range boundaries are sampled, so checkpoint to ensure they are computed only once.
    prepare_checkpoint_dir(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(slices.tasks, *keys, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = partitioned_df.checkpoint()
    partition_cols = [*keys, "range"]
    rows_before = F.sum("count").over(
        Window.partitionBy(keys).orderBy("range")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, rows_before.alias("rows_before"))
    )
    # Only the first key in a partition can have a nonzero offset, so this broadcast has at most one row per task.
    nonzero_offsets_df = F.broadcast(offsets_df.filter(F.col("rows_before") > 0))
    row_number = F.coalesce("rows_before", F.lit(0)) + F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(order)
    )
    return partitioned_df.join(nonzero_offsets_df, partition_cols, "left").select(
        *rows.columns, row_number.alias(output_col)
    )


def with_time_split(
    rows: DataFrame, group_cols: list[str], train_pct: int, slices: SliceConfig
) -> DataFrame:
    """Number each group's rows by ``ts``, symbol and tick, and flag the earliest ``train_pct`` percent for training.

    Adds a 1-based ``row_no`` and ``is_train``. Skewed groups avoid a full sort: ``row_no`` is the row number within the
    time slice plus the row count of all earlier slices. Other groups use a single slice. If ``group_cols`` is empty,
    the table is treated as one skewed group. Group keys must be non-null. ``rows`` is scanned up to three times, so it
    should be narrow.
    """
    time_slice = F.floor(F.unix_micros("ts") / (slices.width or MINUTE))
    order = [name for name in FEATURE_KEY if name in rows.columns]
    group_window = Window.partitionBy(group_cols)
    is_train = (F.col("row_no") * 100 <= F.col("group_rows") * train_pct).alias(
        "is_train"
    )
    if not group_cols:
        sliced_df = rows.withColumn("slice", time_slice)
    elif (
        slices.width is not None
        and (skewed_keys_df := find_skewed_keys(rows, group_cols, slices.segment_rows))
        is not None
    ):
        is_skewed = F.struct(*group_cols) == F.col("timeline")
        slice_id = F.when(is_skewed, time_slice).otherwise(0)
        sliced_df = rows.join(skewed_keys_df, is_skewed, "left").select(
            *rows.columns, slice_id.alias("slice")
        )
    else:
        return (
            rows.withColumn(
                "row_no", F.row_number().over(group_window.orderBy(order)).cast("long")
            )
            .withColumn("group_rows", F.count("*").over(group_window))
            .select(*rows.columns, "row_no", is_train)
        )

    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .count()
        .select(
            *group_cols,
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    # Repartition both sides explicitly. Without group columns the offsets are in a single partition, and Spark would
    # shuffle all rows into it for the join.
    join_keys = [*group_cols, "slice"]
    slice_row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(order))
    return (
        sliced_df.repartition(slices.tasks, *join_keys)
        .join(offsets_df.repartition(slices.tasks, *join_keys), join_keys)
        .withColumn("row_no", F.col("rows_before") + slice_row_number)
        .select(*rows.columns, "row_no", is_train)
    )
