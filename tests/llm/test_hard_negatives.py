"""Check hard-negative mining against a brute-force reference that scores every anchor against every row."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickloom.llm.hard_negatives import (
    PartitionLayout,
    hilbert_keys,
    mine_hard_negatives,
    score_bounds,
    search_file,
    write_candidate_blocks,
)
from tickloom.llm.vectors import max_safe_component
from tickloom.sources.storage import prepare_checkpoint_dir

VECTOR_SCHEMA = "vec_id long, label long, vector array<long>"


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, positives: int = 5, negatives: int = 5
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, x)), n, label == anchor_label)
            for n, label, x in rows
            if n != anchor_id
        )
        for negated_score, positive_id, _ in [entry for entry in ranked if entry[2]][
            :positives
        ]:
            candidates = [
                (n, -s)
                for s, n, same_label in ranked
                if not same_label
                and 80 * -negated_score <= 100 * -s <= 100 * -negated_score
            ]
            for rank, (negative_id, score) in enumerate(
                candidates[:negatives], start=1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, -negated_score, score)
                )
    return sorted(triplets)


@pytest.fixture(scope="module")
def clusters() -> list[tuple]:
    """Generate twelve clusters with mixed labels, with one vector duplicated across a quarter of the rows."""
    rng = np.random.default_rng(0)
    matrix = 1000 * np.vstack([np.eye(6), -np.eye(6)])[
        rng.integers(12, size=2000)
    ] + rng.normal(0, 25, (2000, 6))
    matrix[::4] = matrix[0]
    return list(
        zip(
            range(2000),
            rng.integers(3, size=2000).tolist(),
            matrix.astype(int).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_match_min_and_max_over_bounding_box_corners():
    rng = np.random.default_rng(1)
    vectors, (low, high) = rng.integers(-9, 10, (20, 3)), np.sort(
        rng.integers(-9, 10, (2, 15, 3)), axis=0
    )
    corner_scores = np.array(
        [
            vectors @ np.where(mask, high, low).T
            for mask in product([False, True], repeat=3)
        ]
    )
    np.testing.assert_array_equal(
        score_bounds(vectors, low, high),
        [corner_scores.min(axis=0), corner_scores.max(axis=0)],
    )


@pytest.mark.usefixtures("small_arrow_batches")
@pytest.mark.parametrize(
    "layout",
    [PartitionLayout(), PartitionLayout(16, 20, 30)],
    ids=["one tile", "many tiles"],
)
def test_triplets_match_brute_force(spark, clusters, layout):
    mined = mine_hard_negatives(
        spark.createDataFrame(clusters, VECTOR_SCHEMA),
        F.col("vec_id") % 21 == 0,
        layout=layout,
    )
    expected = brute_force_triplets(clusters, 21)
    assert len(expected) > 2000
    assert sorted(mined.collect()) == expected


def test_score_window_prunes_most_row_groups_of_clustered_data(spark, clusters, store):
    class CountingParquetFile(pq.ParquetFile):
        reads = 0

        def read_row_group(self, *args, **kwargs):
            CountingParquetFile.reads += 1
            return super().read_row_group(*args, **kwargs)

    prepare_checkpoint_dir(spark)
    df = spark.createDataFrame(clusters, VECTOR_SCHEMA).withColumn(
        "is_anchor", F.col("vec_id") % 100 == 1
    )
    blocks = write_candidate_blocks(df, 6, store, 5, PartitionLayout(block_rows=20))
    score_window = F.struct(F.lit(0), F.lit(800_000), F.lit(1_000_000)).cast(
        "struct<id long, least long, most long>"
    )
    anchors = blocks.anchors.withColumn("windows", F.array(score_window)).toArrow()
    zone_maps = blocks.zones.toArrow()
    (file_path,) = Path(store).iterdir()
    for index, anchor_id in enumerate(anchors["anchor_id"].to_pylist()):
        _, anchor_label, anchor = clusters[anchor_id]
        scores = sorted(
            (
                np.dot(anchor, vector)
                for _, label, vector in clusters
                if label != anchor_label
            ),
            reverse=True,
        )
        matches = search_file(
            CountingParquetFile(file_path),
            zone_maps,
            anchors.take([index]),
            6,
            5,
            same_label=False,
        )
        assert (
            matches["score"].to_pylist()
            == [score for score in scores if 800_000 <= score <= 1_000_000][:5]
        )
    assert (anchors.num_rows, zone_maps.num_rows) == (20, 100)
    assert CountingParquetFile.reads < 0.2 * 20 * zone_maps.num_rows


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 1, [5, 1]),
        (2, 1, [5]),
        (3, 2, [4, 0, 9]),
        (4, 2, []),
        (5, 2, [0]),
        (6, 1, [-5]),
        (7, 3, [-5, -1]),
    ]
    rows += [(8, 3, [max_safe_component(3)]), (9, 3, [5]), (-10, -4, [5])]
    ignored_rows = [
        (None, 1, [9]),
        (11, None, [5]),
        (12, 2, None),
        (13, 2, [5, None]),
        (1, 1, [5, 1]),
        (2, 2, [4]),
    ]
    df = spark.createDataFrame([*rows, *ignored_rows, (8, 3, [2**62])], VECTOR_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(
            ["key", "row", "file", "group", "is_anchor", "score"], F.lit("clash")
        )
    )
    mined = mine_hard_negatives(
        df, F.lit(True), positives=2, negatives=3, layout=PartitionLayout(3, 2, 4)
    )
    assert sorted(mined.collect()) == brute_force_triplets(rows, 1, 2, 3)


def test_returns_no_triplets_without_rows_anchors_or_positives(spark):
    df = spark.createDataFrame([(1, 1, [1]), (2, 2, [1])], VECTOR_SCHEMA)
    results = [
        mine_hard_negatives(input_df, F.lit(is_anchor))
        for input_df, is_anchor in [(df, True), (df, False)]
    ]
    results.append(mine_hard_negatives(df.limit(0), F.lit(True)))
    assert [result.collect() for result in results] == [[]] * 3
    assert results[0].dtypes == results[2].dtypes
