"""Tests for shard balance, positions within shards and minimal data movement on rebalancing."""

import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, write_documents
from tickloom.llm.__main__ import main
from tickloom.llm.sharding import assign_shards, document_shards, rebalance


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def shard_skew_ratio(rows: list) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_balances_documents_across_eight_shards_without_python_udfs(
    spark, data_root, tmp_path, capsys
):
    texts = [
        text for (text,) in read_table_rows(data_root / "sf0.01", "documents", "text")
    ]
    texts += EDGE_CASE_TEXTS + [texts[0]] * 500
    shards_df = document_shards(spark, write_documents(tmp_path, texts))
    rows = sorted(shards_df.collect())
    payloads = [(text or "").encode() for text in texts]
    assert [row[:3] for row in rows] == [
        (n, len(payload) + 1, zlib.crc32(payload)) for n, payload in enumerate(payloads)
    ]
    assert {row.shard for row in rows} == set(range(8))
    assert shard_skew_ratio(rows) < 1.001
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    shards_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_adding_shard_moves_rows_only_to_new_shard(spark, store):
    records = spark.range(20_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size")
    )
    initial = sorted(assign_shards(records, store, 4).collect())
    Path(store, "version=2").mkdir()
    rerun, scaled_out = (
        sorted(assign_shards(records, store, num_shards).collect())
        for num_shards in (4, 5)
    )
    assert [rows[0].map_version for rows in (initial, rerun, scaled_out)] == [1, 3, 4]
    assert [row[:-1] for row in rerun] == [row[:-1] for row in initial]
    assert {
        new.shard for old, new in zip(initial, scaled_out) if new.shard != old.shard
    } == {4}
    assert shard_skew_ratio(scaled_out) < 1.011
    with pytest.raises(ValueError, match="4096 virtual slots"):
        assign_shards(records, store, 4, virtual_slots=64)


@pytest.mark.parametrize("hot_id", [-1, None])
def test_hot_key_is_spread_and_other_keys_keep_their_slots(spark, store, hot_id):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_id)
    records = spark.range(6000).select(doc_id.alias("doc_id"), F.lit(10).alias("size"))
    rows = assign_shards(
        records.withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(4096))), store, 8
    ).collect()
    assert len(rows) == 6000
    assert shard_skew_ratio(rows) < 1.011
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert all(row.virtual_slot == row.home for row in rows if row.doc_id != hot_id)


def test_duplicate_key_assignment_is_partition_invariant(spark, store):
    rows = [
        (num_copies, n % 5, f"text {n % 7}")
        for num_copies in (1, 16, 17, 3000)
        for n in range(num_copies)
    ]
    records = spark.createDataFrame(rows, "doc_id long, size long, text string")
    records = records.withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(4096)))
    single_partition, multi_partition = (
        sorted(assign_shards(records.repartition(n), f"{store}/{n}", 8).collect())
        for n in (1, 11)
    )
    assert single_partition == multi_partition
    assert {row.doc_id for row in single_partition if row.virtual_slot == row.home} == {
        1,
        16,
        17,
        3000,
    }


def test_keep_keys_together_colocates_identical_texts(spark, store):
    records = spark.range(6000).select(
        F.xxhash64(F.col("id") % 500).alias("text_hash"), F.lit(10).alias("size")
    )
    rows = assign_shards(
        records, store, 8, key="text_hash", keep_keys_together=True
    ).collect()
    assert len({(row.text_hash, row.shard) for row in rows}) == 500
    assert shard_skew_ratio(rows) < 1.02


def test_removing_shard_reassigns_only_its_slots():
    slot_to_shard = [slot % 3 for slot in range(12)]
    rebalanced = rebalance([1] * 12, slot_to_shard, 2, 0.01)
    assert Counter(rebalanced) == {0: 6, 1: 6}
    assert all(new == old for new, old in zip(rebalanced, slot_to_shard) if old < 2)


def test_handles_edge_case_records_and_empty_input(spark, store):
    rows = [
        (None, 5, "a", "b"),
        (None, None, "a", "b"),
        (1, 10**12, "a", "b"),
        (2, 3, "a", "b"),
        (2, 3, "a", "b"),
    ]
    records = spark.createDataFrame(
        rows, "doc_id long, size long, bytes string, shard string"
    )
    assert assign_shards(records.limit(0), store, 8).collect() == []
    assert spark.read.parquet(store).groupBy("shard").count().select(
        "count"
    ).distinct().collect() == [(512,)]
    assigned = assign_shards(records, store, 8).collect()
    assert Counter(row[:3] for row in assigned) == Counter(row[:3] for row in rows)
    assert_contiguous_positions([(row.shard, row.position) for row in assigned])


def test_cli_persists_shard_map_and_writes_output(spark, tmp_path, store):
    path_args = [
        "--data-dir",
        write_documents(tmp_path, ["text"] * 30),
        "--output",
        f"{tmp_path}/result",
    ]
    main(["document_shards", *path_args, "--map-dir", store, "--shards", "3"])
    assert Counter(
        row.shard for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == {0: 10, 1: 10, 2: 10}
    assert spark.read.parquet(f"{store}/version=1").count() == 4096
