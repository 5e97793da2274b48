"""Check that a stream's reads and state stay bounded regardless of uptime or backlog size."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.landing import make_ticks
from tests.market import seconds_after_open, create_df, write_tables
from tickloom.plans.registry import ModelRegistry
from tickloom.schemas import TREE_MODEL_SCHEMA
from tickloom.streaming import duckdb_sql, market
from tickloom.streaming.feeds import (
    ARRIVAL_ORDER,
    FileFeed,
    deduplicate_and_validate_batch,
)
from tickloom.streaming.state import PERIOD_MICROS, TimeIndexedLog

# Tick n arrives n intervals after the epoch, giving 20 ticks per period.
TICK_INTERVAL = PERIOD_MICROS // 20


def create_ticks_df(spark, *tick_ids: int) -> DataFrame:
    ids_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tick_ids)).cast("array<long>")).alias("tick_id")
    )
    return ids_df.withColumn(
        "received_at", F.timestamp_micros(F.col("tick_id") * TICK_INTERVAL)
    )


def deduplicate_batch(
    spark, state_dir: str, batch_id: int, *tick_ids: int
) -> tuple[list[int], set[str]]:
    """Return the batch's new tick IDs and the names of the state directories read to deduplicate it."""
    new_ticks_df = deduplicate_and_validate_batch(
        create_ticks_df(spark, *tick_ids),
        batch_id,
        state_dir,
        ARRIVAL_ORDER,
        FileFeed("nowhere"),
    ).rows
    return sorted(row.tick_id for row in new_ticks_df.collect()), {
        Path(file).parent.name for file in new_ticks_df.inputFiles()
    }


def test_deduplication_prunes_partitions_and_retains_all_keys_after_200_batches(
    spark, store
):
    key = F.struct(
        (F.col("id") * TICK_INTERVAL).alias("micros"), F.col("id").alias("tick_id")
    ).alias("key")
    for batch_id in range(200):
        keys_df = spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1).select(
            key
        )
        TimeIndexedLog(spark, store, keys_df.schema, F.col("key.micros"), batch_id).add(
            keys_df, batch_id // 10, batch_id // 10
        )
    assert len(list(Path(store, "recent").iterdir())) == 31
    assert [
        len(list(period_dir.glob("*.parquet")))
        for period_dir in Path(store).glob("archive/period=*")
    ] == [1] * 17

    assert deduplicate_batch(spark, store, 200, 45, 400) == ([400], {"period=2"})
    assert deduplicate_batch(spark, store, 201, 401) == ([401], set())
    assert deduplicate_batch(spark, store, 202, *range(403))[0] == [402]


@pytest.mark.usefixtures("frequent_snapshots")
def test_batch_retry_after_compaction_returns_same_rows(spark, store):
    batches = [[0, 1], [], [1, 2, 30, 50], [0, 70], [30, 71, 90]]
    for batch_id, (tick_ids, expected_ids) in enumerate(
        zip(batches, [[0, 1], [], [2, 30, 50], [70], [71, 90]])
    ):
        assert [
            deduplicate_batch(spark, store, batch_id, *tick_ids)[0] for _ in range(2)
        ] == [expected_ids, expected_ids]
    with pytest.raises(ValueError, match="1 rows of batch 5 landed out of order"):
        deduplicate_batch(spark, store, 5, 2, 3)


def test_backlog_with_uneven_file_sizes_respects_bytes_per_batch(
    spark, store, feed, tmp_path
):
    ticks = make_ticks(range(6030))
    boundaries = [0, 10, 20, 3020, 6020, 6030]
    for start, end in zip(boundaries, boundaries[1:]):
        feed.land(ticks[start:end])
    file_sizes = [file.stat().st_size for file in sorted(feed.folder.iterdir())]
    limited_feed = FileFeed(feed.feed.folder, bytes_per_batch=sum(file_sizes[:3]))
    data_dir = write_tables(tmp_path / "inputs", feed_ticks=ticks)
    rates_df = market.ingest_stats_stream(spark, data_dir, store, limited_feed)
    assert_same_rows(rates_df, run_sql(duckdb_sql.INGEST_RATES, data_dir))
    batch_counts_df = (
        spark.read.parquet(f"{store}/ingest_intervals").groupBy("batch_id").sum("ticks")
    )
    assert sorted(batch_counts_df.collect()) == [(0, 3020), (1, 3010)]


def test_registry_caches_weights_and_skips_reads_without_new_model(
    spark, tables, tmp_path, monkeypatch
):
    model_dir = tmp_path / "odd + name 100%"
    reads = []
    for method in ("versions", "_read_weights"):
        original = getattr(ModelRegistry, method)

        def read_spy(registry, kind, *version_and_file, original=original):
            reads.append(version_and_file[0] if version_and_file else "versions")
            return original(registry, kind, *version_and_file)

        monkeypatch.setattr(ModelRegistry, method, read_spy)
    registry = ModelRegistry(spark, [str(model_dir)])

    def save_models(*models: dict) -> None:
        create_df(spark, list(models), TREE_MODEL_SCHEMA).write.mode("append").parquet(
            f"{model_dir}/tree_models.parquet"
        )

    def get_versions_and_reads(start_second: int) -> tuple[list[str], list[str]]:
        reads.clear()
        models, _ = registry.in_force(
            "tree",
            (
                seconds_after_open(start_second),
                seconds_after_open(start_second) + timedelta(seconds=10),
            ),
        )
        return [model["version"] for model in models], list(reads)

    assert get_versions_and_reads(0) == ([], [])
    save_models(*tables["tree_models"])
    assert get_versions_and_reads(40) == (["t1"], ["versions", "t1"])
    assert get_versions_and_reads(50) == (["t1"], [])
    assert get_versions_and_reads(100) == (["t1", "t2", "t3"], ["t2", "t3"])
    save_models(
        tables["tree_models"][0]
        | {"version": "own", "saved_at": seconds_after_open(106), "trading_symbol": "A"}
    )
    assert get_versions_and_reads(110) == (["t3"], ["versions"])
    save_models(
        tables["tree_models"][0]
        | {"version": "new", "saved_at": seconds_after_open(125)}
    )
    assert get_versions_and_reads(120) == (["t3", "new"], ["versions", "new"])
    assert (
        "trees"
        not in registry.versions("tree")._jdf.queryExecution().executedPlan().toString()
    )
