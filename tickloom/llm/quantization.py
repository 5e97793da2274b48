"""Product quantization of vectors to one byte per subvector, with norm-of-sum bounds (Newling and Fleuret, 2016).

Each subspace has a codebook trained by Lloyd's algorithm in exact integer arithmetic. Between rounds, every subvector
stores the distances to its assigned and second-nearest centroids, and the round in which each was computed. All earlier
codebooks are retained, so a bound is loosened by a centroid's net displacement since that round. This never exceeds the
sum of its per-round displacements, and is much smaller for an oscillating centroid. Only subvectors whose bounds
overlap are rescanned against the full codebook. This pruning never changes an assignment.

A round reads and writes the vectors without a shuffle. Only codebook-sized partial sums leave the tasks.
"""

import hashlib
import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.joins import join_lookup
from tickloom.llm.vectors import (
    LONG_MAX,
    to_fixed_point,
    to_padded_matrix,
    inner_products,
    to_lists,
    to_clipped_matrix,
    drop_null_vectors,
)
from tickloom.sources.storage import resolve_hadoop_path, create_scratch_dir

log = logging.getLogger(__name__)

# Widen bounds by this factor, which comfortably covers floating-point error in the square roots.
_BOUND_SAFETY_FACTOR = 1 + 1e-9

_BATCH_ROWS = 2048


class DistanceBounds(NamedTuple):
    """Centroid assignments and distance bounds. Every field has one row per vector and one column per subspace.

    Attributes:
        entry: the index of the nearest centroid.
        upper: the squared distance to that centroid as of round ``upper_round``.
        lower: the minimum squared distance to any other centroid as of round ``lower_round``.
    """

    entry: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray


class QuantizationResult(NamedTuple):
    """The codes and codebooks returned by ``quantize``.

    Attributes:
        codes: ``vec_id``, ``label``, ``code`` (one byte per subvector), ``error`` (the squared reconstruction error)
            and ``rescans`` (the number of subvectors that needed a full codebook scan in the final assignment).
        codebooks: the final centroids, indexed by subspace, centroid and component.
    """

    codes: DataFrame
    codebooks: np.ndarray


def _distance_to_assigned_centroid(
    parts: np.ndarray, codebooks: np.ndarray, assignments: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each subvector selected by ``mask`` to its assigned centroid."""
    return ((parts[mask] - codebooks[np.nonzero(mask)[1], assignments[mask]]) ** 2).sum(
        axis=1
    )


def reassign_centroids(
    parts: np.ndarray, history: np.ndarray, prev_bounds: DistanceBounds | None
) -> DistanceBounds:
    """Assign each subvector to its nearest centroid in the latest codebooks, breaking ties by lowest index.

    ``parts`` is indexed by vector, subspace and component, and ``history`` by round, subspace, centroid and component.
    ``prev_bounds`` is the previous round's result and is updated in place.
    """
    current_round = len(history) - 1
    codebooks = history[-1]
    subspaces = np.arange(parts.shape[1])
    if prev_bounds is None:
        bounds = DistanceBounds(*np.zeros((5, *parts.shape[:2]), np.int64))
        needs_rescan = np.ones(parts.shape[:2], bool)
    else:
        bounds = prev_bounds
        drift = np.sqrt(((codebooks - history) ** 2).sum(axis=3))
        # The lower bound can decrease by at most the largest displacement among the other centroids.
        second_max_drift, max_drift = np.moveaxis(
            np.sort(np.pad(drift, [(0, 0), (0, 0), (1, 0)]))[:, :, -2:, None], 2, 0
        )
        max_other_drift = np.where(drift == max_drift, second_max_drift, max_drift)
        lower_bound = (
            np.sqrt(bounds.lower)
            - _BOUND_SAFETY_FACTOR
            * max_other_drift[bounds.lower_round, subspaces, bounds.entry]
        )
        needs_rescan = (
            _BOUND_SAFETY_FACTOR
            * (
                np.sqrt(bounds.upper)
                + drift[bounds.upper_round, subspaces, bounds.entry]
            )
            >= lower_bound
        )
        bounds.upper[needs_rescan] = _distance_to_assigned_centroid(
            parts, codebooks, bounds.entry, needs_rescan
        )
        bounds.upper_round[needs_rescan] = current_round
        needs_rescan &= _BOUND_SAFETY_FACTOR * np.sqrt(bounds.upper) >= lower_bound

    for subspace, entries in enumerate(codebooks):
        rescan_rows = np.flatnonzero(needs_rescan[:, subspace])
        subvectors = parts[rescan_rows, subspace]
        row_indices = np.arange(len(rescan_rows))
        # A subvector's squared norm is constant across centroids, so add it only to the two smallest distances.
        distances = inner_products(subvectors, -2 * entries) + (entries**2).sum(axis=1)
        squared_norms = (subvectors**2).sum(axis=1)
        nearest = distances.argmin(axis=1)
        bounds.entry[rescan_rows, subspace], bounds.upper[rescan_rows, subspace] = (
            nearest,
            distances[row_indices, nearest] + squared_norms,
        )
        distances[row_indices, nearest] = LONG_MAX - squared_norms
        bounds.lower[rescan_rows, subspace] = distances.min(axis=1) + squared_norms
    bounds.upper_round[needs_rescan] = bounds.lower_round[needs_rescan] = current_round
    return bounds


def _assign_batches(
    batches: Iterable[pa.RecordBatch], history: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, DistanceBounds]]:
    """Yield each slice of ``batches`` with its subvectors and their bounds for the latest codebooks in ``history``."""
    _, n_subspaces, _, subvector_dim = history.shape
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_ROWS):
            chunk, prev_bounds = batch.slice(offset, _BATCH_ROWS), None
            parts = to_clipped_matrix(
                chunk["vector"], n_subspaces * subvector_dim
            ).reshape(-1, n_subspaces, subvector_dim)
            if len(history) > 1:
                prev_bounds = DistanceBounds(
                    *(
                        to_padded_matrix(chunk[name], n_subspaces)
                        for name in DistanceBounds._fields
                    )
                )
            yield chunk, parts, reassign_centroids(parts, history, prev_bounds)


def _with_bounds(state_df: DataFrame, history: np.ndarray) -> DataFrame:
    """Assign centroids and return the vectors with an array column for each ``DistanceBounds`` field."""

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, bounds in _assign_batches(batches, history):
            passthrough_cols = {
                name: chunk[name] for name in ("vec_id", "label", "vector")
            }
            yield pa.record_batch(
                passthrough_cols
                | dict(zip(DistanceBounds._fields, map(to_lists, bounds)))
            )

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("vector", *DistanceBounds._fields)
    )
    return state_df.mapInArrow(
        assign_partition, f"vec_id long, label long, {array_fields}"
    )


def _update_centroids(state_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floored mean of its subvectors. Centroids of empty clusters are unchanged."""
    n_subspaces, n_centroids, subvector_dim = codebooks.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((subvector_dim, n_subspaces * n_centroids), np.int64)
        counts = np.zeros(n_subspaces * n_centroids, np.int64)
        for batch in batches:
            cells = (
                to_padded_matrix(batch["entry"], n_subspaces)
                + n_centroids * np.arange(n_subspaces)
            ).ravel()
            parts = to_clipped_matrix(
                batch["vector"], n_subspaces * subvector_dim
            ).reshape(-1, subvector_dim)
            counts += np.bincount(cells, minlength=len(counts))
            for total, components in zip(totals, parts.T):
                np.add.at(total, cells, components)
        cells = {
            "cell": np.arange(totals.size),
            "total": totals.T.ravel(),
            "parts": counts.repeat(subvector_dim),
        }
        yield pa.record_batch(cells)

    sums_df = (
        state_df.select("vector", "entry")
        .mapInArrow(compute_partial_sums, "cell long, total long, parts long")
        .filter(F.col("parts") > 0)
        .groupBy("cell")
        .agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("parts"))
    )
    means = codebooks.copy()
    for cell, total, count in sums_df.collect():
        means.flat[cell] = int(total) // count
    return means


def quantize(
    vectors_df: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> QuantizationResult:
    """Train ``parts`` codebooks on all of ``vectors_df`` and encode each vector by its nearest centroids.

    ``vectors_df`` has ``vec_id``, an integer ``label`` that is passed through, and ``vector``, an integer array. The
    codebooks are seeded from the ``entries`` smallest ids, or from all vectors if there are fewer. Each of the
    ``rounds`` iterations updates every centroid to the floored mean of its subvectors, which are then reassigned.
    Nothing larger than the codebooks is collected, and tasks receive one copy of them per round.

    Rows whose vector is null or contains a null are dropped. Rows with null or duplicate ids are all encoded; for
    seeding, null ids sort last and duplicate ids are ordered by vector. Distance ties go to the lowest index. Vectors
    are zero-padded to a common length divisible by ``parts``, and components are clipped to ``max_safe_component``.
    Other columns are ignored. Empty input produces no codes and empty codebooks.
    """
    if not (0 < entries <= 256 and parts > 0 and rounds >= 0):
        raise ValueError(
            "entries must lie between 1 and 256, parts must be positive and rounds not negative"
        )
    spark = vectors_df.sparkSession
    scratch_dir = create_scratch_dir(vectors_df.sparkSession, "quantization")

    def materialize(df: DataFrame, step: int) -> DataFrame:
        """Replace the saved state. Its small integers take far less space in Parquet than in a checkpoint."""
        df.write.parquet(f"{scratch_dir}/{step}")
        file_system, prev_path = resolve_hadoop_path(spark, f"{scratch_dir}/{step - 1}")
        file_system.delete(prev_path, True)
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{step}")

    state_df = materialize(drop_null_vectors(vectors_df), 0)
    subvector_dim = max(
        -(-(state_df.agg(F.max(F.size("vector"))).first()[0] or 0) // parts), 1
    )
    seeds = (
        state_df.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    )
    history = (
        to_clipped_matrix(seeds["vector"], parts * subvector_dim)
        .reshape(1, -1, parts, subvector_dim)
        .swapaxes(1, 2)
    )
    for step in range(1, rounds + 1 if seeds.num_rows else 0):
        state_df = materialize(_with_bounds(state_df, history), step)
        history = np.append(history, [_update_centroids(state_df, history[-1])], axis=0)
        log.info(
            "Round %d moved %d entries",
            step,
            (history[-1] != history[-2]).any(axis=2).sum(),
        )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, subvectors, bounds in _assign_batches(batches, history):
            is_stale = bounds.upper_round < rounds
            bounds.upper[is_stale] = _distance_to_assigned_centroid(
                subvectors, history[-1], bounds.entry, is_stale
            )
            code_buffer = pa.py_buffer(bounds.entry.astype(np.uint8))
            encoded_cols = {
                "code": pa.Array.from_buffers(
                    pa.binary(parts), chunk.num_rows, [None, code_buffer]
                ).cast(pa.binary()),
                "error": bounds.upper.sum(axis=1),
                "rescans": (bounds.lower_round == rounds).sum(axis=1),
            }
            yield pa.record_batch(
                {"vec_id": chunk["vec_id"], "label": chunk["label"]} | encoded_cols
            )

    codes_df = state_df.mapInArrow(
        encode_partition,
        "vec_id long, label long, code binary, error long, rescans long",
    )
    return QuantizationResult(codes_df, history[-1])


def decode_vectors(codes_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Reconstruct ``vector`` by concatenating the centroids indexed by ``code``. A null code decodes to null."""
    parts = len(codebooks)

    @F.arrow_udf("array<long>")
    def decode(code: pa.Array) -> pa.Array:
        assignments = np.frombuffer(
            b"".join(code.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        vectors = to_lists(
            codebooks[np.arange(parts), assignments].reshape(
                -1, parts * codebooks.shape[2]
            )
        )
        is_null = code.is_null().to_numpy(zero_copy_only=False)
        return vectors.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    return codes_df.withColumn("vector", decode("code"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 bytes and report its error, its label's total error and a codebook digest."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes_df, codebooks = quantize(
        embeddings_df.withColumn("vector", to_fixed_point("embedding", 256))
    )
    codes_df = codes_df.checkpoint()
    label_errors_df = codes_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return join_lookup(codes_df, label_errors_df, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
