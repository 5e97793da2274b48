"""Size-balanced sharding over a fixed number of virtual slots, using only built-in Spark functions.

A record's key always hashes to the same virtual slot, and a small slot map assigns each slot to a shard. When the data
or the shard count changes, a few slots are reassigned and only their records move. Every version of the map is
retained, so readers can locate records in any earlier layout.
"""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.timelines import MAX_BROADCAST_ROWS
from tickloom.sources.storage import (
    list_paths,
    prepare_checkpoint_dir,
    create_scratch_dir,
)

_SLOT_MAP_SCHEMA = (
    "virtual_slot int, shard int, bytes long, rows long, first_position long"
)


def salt_duplicate_keys(
    df: DataFrame, key: str, salt_col: str, counted: DataFrame | None = None
) -> DataFrame:
    """Set ``salt_col`` to null for the first row of each ``key`` and to a distinct salt for each additional row.

    Null is treated as a regular key. The first row is the one with the smallest content hash. Each salt is derived from
    the row's content and its index among identical rows. Identical rows are interchangeable, so the result does not
    depend on input order or partitioning. Pass ``counted`` to detect duplicate keys from a cheaper source.
    """
    prepare_checkpoint_dir(df.sparkSession)
    duplicate_keys_df = (
        (df if counted is None else counted)
        .groupBy(F.xxhash64(key).alias("key"))
        .count()
        .filter(F.col("count") > 1)
        .select("key")
        .checkpoint()
    )
    n_duplicate_keys = duplicate_keys_df.count()
    unsalted_df = df.withColumn(salt_col, F.lit(None).cast("long"))
    if n_duplicate_keys == 0:
        return unsalted_df
    if n_duplicate_keys <= MAX_BROADCAST_ROWS:
        duplicate_keys_df = F.broadcast(duplicate_keys_df)

    # Number identical rows within each partition, offset by their cumulative count in earlier partitions.
    keyed_df = unsalted_df.select(
        F.struct("*").alias("row"), F.xxhash64(key).alias("key")
    )
    content_hash = F.col("content")
    grouping_cols = {
        "content": F.xxhash64(F.to_json("row")),
        "part": F.spark_partition_id(),
    }
    duplicates_df = (
        keyed_df.join(duplicate_keys_df, "key", "left_semi")
        .withColumns(grouping_cols)
        .checkpoint()
    )
    counts_df = duplicates_df.groupBy("key", *grouping_cols).count()
    offsets_df = counts_df.withColumn(
        "end",
        F.sum("count").over(Window.partitionBy("key", content_hash).orderBy("part")),
    )
    min_hashes_df = counts_df.groupBy("key").agg(
        F.min(content_hash).alias("content"), F.lit(True).alias("is_least")
    )
    duplicate_index = F.col("end") - F.row_number().over(
        Window.partitionBy("key", *grouping_cols).orderBy("part")
    )
    salted_df = (
        duplicates_df.join(
            offsets_df.join(min_hashes_df, ["key", "content"], "left"),
            ["key", *grouping_cols],
        )
        .withColumn("copy", duplicate_index)
        .withColumn(
            "salt",
            F.when(
                F.col("is_least").isNull() | (F.col("copy") > 0),
                F.xxhash64(content_hash, "copy"),
            ),
        )
        .select(F.col("row").withField(salt_col, F.col("salt")).alias("row"))
    )
    return salted_df.union(
        keyed_df.join(duplicate_keys_df, "key", "left_anti").select("row")
    ).select("row.*")


def rebalance(
    slot_sizes: list[int], assignments: list[int | None], shards: int, tolerance: float
) -> list[int]:
    """Return slot-to-shard assignments that roughly balance bytes across shards while moving few slots.

    ``assignments`` holds each slot's current shard, or None. Slots without a valid shard go to the least-loaded shard,
    largest first. The most-loaded shard with a suitable slot then transfers the slot closest to half their load gap to
    the least-loaded shard. This repeats until the gaps are within ``tolerance`` times the mean load or no move helps.
    """
    shard_slots = [set() for _ in range(shards)]
    loads = [0] * shards
    unassigned_slots = []
    for slot, assigned_shard in enumerate(assignments):
        if assigned_shard is None or assigned_shard >= shards:
            unassigned_slots.append(slot)
        else:
            shard_slots[assigned_shard].add(slot)
            loads[assigned_shard] += slot_sizes[slot]
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        # Distribute empty slots too, because they fill up as the data grows.
        target = min(
            range(shards),
            key=lambda shard: (
                loads[shard] if slot_sizes[slot] else len(shard_slots[shard])
            ),
        )
        shard_slots[target].add(slot)
        loads[target] += slot_sizes[slot]

    allowed_gap = tolerance * sum(slot_sizes) / shards
    while True:
        target = loads.index(min(loads))
        for source in sorted(range(shards), key=lambda shard: -loads[shard]):
            gap = loads[source] - loads[target]
            if gap > allowed_gap and (
                candidates := [
                    slot for slot in shard_slots[source] if 0 < slot_sizes[slot] < gap
                ]
            ):
                break
        else:
            return [
                shard
                for _, shard in sorted(
                    (slot, shard)
                    for shard in range(shards)
                    for slot in shard_slots[shard]
                )
            ]
        _, slot = min((abs(gap - 2 * slot_sizes[slot]), slot) for slot in candidates)
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]


def assign_shards(
    records_df: DataFrame,
    map_dir: str,
    shards: int,
    key: str = "doc_id",
    size_col: str = "size",
    virtual_slots: int = 4096,
    tolerance: float = 0.01,
    keep_keys_together: bool = False,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 per shard) and ``map_version`` columns.

    Sums the bytes in ``size_col`` per slot, rebalances the latest slot map in ``map_dir``, and writes the new map to
    ``map_dir/version=N``. If no map exists, all slots are assigned from scratch. Choose ``virtual_slots`` once, at a
    few hundred times the maximum expected shard count; it bounds the amount of data collected and broadcast. Write the
    shards with ``result.write.partitionBy("shard")``.

    The first row of each key, including the null key, goes to that key's slot. Additional rows are salted by content
    across all slots, since no map can balance a single hot slot. With ``keep_keys_together`` they stay in the key's
    slot at consecutive positions in ascending size order, and the largest key limits the achievable balance. A null
    size counts as 0. Other columns are passed through, except those named like the added columns, which are replaced.
    Empty input produces no rows and a map with evenly distributed slots.
    """
    if not 0 < shards <= virtual_slots:
        raise ValueError("shards must be at least 1 and at most virtual_slots")
    spark = records_df.sparkSession
    prepare_checkpoint_dir(spark)
    records_df = records_df.drop(
        "virtual_slot", "shard", "position", "map_version"
    ).checkpoint()
    if keep_keys_together:
        records_df = records_df.withColumn("position", F.lit(None).cast("long"))
    else:
        records_df = salt_duplicate_keys(records_df, key, "position")
    # A null salt leaves the key's hash unchanged.
    slotted_df = records_df.withColumn(
        "virtual_slot",
        F.pmod(F.xxhash64(key, "position"), F.lit(virtual_slots)).cast("int"),
    )
    slot_sizes = [0] * virtual_slots
    row_counts = [0] * virtual_slots
    for slot, total_bytes, count in (
        slotted_df.groupBy("virtual_slot").agg(F.sum(size_col), F.count("*")).collect()
    ):
        slot_sizes[slot], row_counts[slot] = int(total_bytes or 0), count

    # A version without a _SUCCESS marker is from a failed run. Skip it, but do not reuse its version number.
    version_paths = {
        int(path.rpartition("=")[2]): path
        for path in list_paths(spark, f"{map_dir}/version=*")
    }
    latest_path = next(
        (
            version_paths[n]
            for n in sorted(version_paths, reverse=True)
            if list_paths(spark, f"{version_paths[n]}/_SUCCESS")
        ),
        None,
    )
    assignments = [None] * virtual_slots
    if latest_path:
        assignments = [
            row.shard
            for row in sorted(
                spark.read.schema(_SLOT_MAP_SCHEMA).parquet(latest_path).collect()
            )
        ]
        if len(assignments) != virtual_slots:
            raise ValueError(
                f"The map in {map_dir} has {len(assignments)} virtual slots, not {virtual_slots}"
            )

    entries, shard_offsets = [], [0] * shards
    for slot, shard in enumerate(rebalance(slot_sizes, assignments, shards, tolerance)):
        entry = {
            "virtual_slot": slot,
            "shard": shard,
            "bytes": slot_sizes[slot],
            "rows": row_counts[slot],
        }
        entries.append(entry | {"first_position": shard_offsets[shard]})
        shard_offsets[shard] += row_counts[slot]
    version = max(version_paths, default=0) + 1
    slot_map_expr = F.inline(
        F.from_json(F.lit(json.dumps(entries)), f"array<struct<{_SLOT_MAP_SCHEMA}>>")
    )
    spark.range(0, 1, numPartitions=1).select(slot_map_expr).write.parquet(
        f"{map_dir}/version={version}"
    )

    slot_map_df = spark.read.schema(_SLOT_MAP_SCHEMA).parquet(
        f"{map_dir}/version={version}"
    )
    position_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy(key, size_col, "position")
        )
        - 1
    )
    return (
        slotted_df.withColumn("position", position_in_slot)
        .alias("records")
        .join(F.broadcast(slot_map_df).alias("map"), "virtual_slot")
        .select(
            *(
                F.col(f"records.`{name}`")
                for name in slotted_df.drop("position").columns
            ),
            "map.shard",
            (F.col("map.first_position") + F.col("records.position")).alias("position"),
            F.lit(version).alias("map_version"),
        )
    )


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign documents to size-balanced shards and return each document's size, checksum, shard and position."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    records_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        records_df, map_dir or create_scratch_dir(spark, "slot-map"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
