"""Tests for product quantization against a reference Lloyd's algorithm with no distance-bound pruning."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tickloom.llm.quantization import (
    DistanceBounds,
    decode_vectors,
    quantize,
    reassign_centroids,
)
from tickloom.llm.vectors import max_safe_component

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>"


def squared_distances(subvectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)


def reference_kmeans(
    subvectors: np.ndarray, num_centroids: int, num_iterations: int
) -> np.ndarray:
    """Return the initial codebooks followed by the codebooks after each iteration."""
    history = [subvectors[:num_centroids].swapaxes(0, 1)]
    for _ in range(num_iterations):
        codebooks = history[-1].copy()
        assignments = squared_distances(subvectors, history[-1]).argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if len(
                members := subvectors[assignments[:, subspace] == centroid, subspace]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
        history.append(codebooks)
    return np.array(history)


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(np.int64, (12, 2, 2), elements=st.integers(-6, 6)),
    arrays(
        np.int64,
        st.tuples(st.just(2), st.integers(1, 4), st.just(2)),
        elements=st.integers(-6, 6),
    ),
    st.integers(0, 1000),
)
def test_pruned_assignments_match_brute_force_with_centroid_drift_and_ties(
    subvectors, initial_codebooks, seed
):
    history = initial_codebooks + np.random.default_rng(seed).choice(
        [-1, 0, 0, 0, 1], (6, *initial_codebooks.shape)
    ).cumsum(axis=0)
    bounds = None
    for iteration in range(1, len(history) + 1):
        bounds = reassign_centroids(subvectors, history[:iteration], bounds)
        assert (
            bounds.entry.tolist()
            == squared_distances(subvectors, history[iteration - 1])
            .argmin(axis=2)
            .tolist()
        )


def test_oscillating_centroid_does_not_trigger_rescan():
    # The second-nearest centroid moves 270 in total, well over the gap of 90, but its net displacement never exceeds 30.
    history = np.array([[[[10], [100 - 30 * (step % 2)]]] for step in range(10)])
    bounds = None
    for iteration in range(1, 11):
        bounds = reassign_centroids(
            np.zeros((1, 1, 1), np.int64), history[:iteration], bounds
        )
    assert DistanceBounds(*(field.item() for field in bounds)) == DistanceBounds(
        0, 100, 0, 10_000, 0
    )


@pytest.mark.usefixtures("small_arrow_batches")
@pytest.mark.parametrize("partitions", [1, 7])
def test_codes_and_decoding_match_reference_with_few_rescans(spark, partitions):
    rng = np.random.default_rng(0)
    matrix = (rng.integers(-3, 4, (8, 12)) * 300)[
        rng.integers(8, size=900)
    ] + rng.integers(-40, 41, (900, 12))
    vectors_df = spark.createDataFrame(
        [(n, n % 3, row) for n, row in enumerate(matrix.tolist())], VECTOR_SCHEMA
    )
    codes, codebooks = quantize(
        vectors_df.repartition(partitions), parts=4, entries=8, rounds=5
    )

    subvectors = matrix.reshape(900, 4, 3)
    assert codebooks.tolist() == reference_kmeans(subvectors, 8, 5)[-1].tolist()
    rows = sorted(decode_vectors(codes, codebooks).collect())
    assert [list(row.code) for row in rows] == squared_distances(
        subvectors, codebooks
    ).argmin(axis=2).tolist()
    assert [row.error for row in rows] == (
        (matrix - [row.vector for row in rows]) ** 2
    ).sum(axis=1).tolist()
    assert sum(row.rescans for row in rows) < 0.3 * 900 * 4


def test_encodes_edge_case_rows(spark):
    limit = max_safe_component(4)
    rows = [
        (1, None, [-5]),
        (1, 2, [7, 7, 7]),
        (2, 2, []),
        (3, 2, [2**62, -(2**62)]),
        (3, 2, [2**62, -(2**62)]),
    ]
    rows.append((None, 1, [1, 2, 3]))
    padded = [
        [-5, 0, 0, 0],
        [7, 7, 7, 0],
        [0] * 4,
        [limit, -limit, 0, 0],
        [limit, -limit, 0, 0],
        [1, 2, 3, 0],
    ]
    vectors_df = spark.createDataFrame(
        [(0, 1, None), (0, 1, [1, None]), *rows[::-1]], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys([*DistanceBounds._fields, "code", "error"], F.lit("clash"))
    )
    codes, codebooks = quantize(vectors_df, parts=2, entries=2)

    subvectors = np.array(padded).reshape(-1, 2, 2)
    assert codebooks.tolist() == reference_kmeans(subvectors, 2, 2)[-1].tolist()
    errors = squared_distances(subvectors, codebooks).min(axis=2).sum(axis=1).tolist()
    expected = Counter(
        (vec_id, label, error) for (vec_id, label, _), error in zip(rows, errors)
    )
    assert Counter(codes.select("vec_id", "label", "error").collect()) == expected
    decoded_df = decode_vectors(
        codes.withColumn("code", F.when(F.col("vec_id") == 2, F.col("code"))), codebooks
    )
    assert [row.vec_id for row in decoded_df.collect() if row.vector] == [2]


def test_small_input_becomes_centroids_and_empty_input_returns_no_codes(spark):
    vectors_df = spark.createDataFrame(
        [(1, 1, [3] * 16), (2, 1, [-4] * 16)], VECTOR_SCHEMA
    )
    codes, codebooks = quantize(vectors_df)
    assert codebooks.shape == (16, 2, 1)
    assert sorted(codes.select("code", "error").collect()) == [
        (bytes(16), 0),
        (b"\1" * 16, 0),
    ]
    codes, codebooks = quantize(vectors_df.limit(0))
    assert (codes.collect(), codebooks.size) == ([], 0)
