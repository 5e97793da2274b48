"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are ranked by their *projection* onto the query direction: their norm times the cosine of the angle to the
query. Angular distance satisfies the triangle inequality, so queries and data are partitioned by their nearest pivot
by angle. Each pivot's data is further split into norm bands. Each band is a cell with its own radius, so a high-norm
vector loosens only the bound of its own cell.

Each pivot contributes a few *seed vectors*, those with the largest projection onto it. They give each query a lower
bound (``floor``) on its k-th best projection. A vector is replicated only to query groups whose lower bound it could
meet, and tasks prune cells by the same bound. Bounds only route rows; scores are computed from the input integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.vectors import LONG_MAX, LONG_MIN, to_padded_matrix
from tickloom.sources.storage import prepare_checkpoint_dir

_SAMPLES_PER_PIVOT = 16

# Safety margin applied to cosines in bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-5

# Number of queries scored per matrix product.
_QUERY_BATCH_SIZE = 64


def _directions_and_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and norm. Zero vectors map to an extra axis orthogonal to all other vectors."""
    norms = np.linalg.norm(matrix.astype(float), axis=1)
    return np.column_stack([matrix / np.maximum(norms, 1)[:, None], norms == 0]), norms


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _projection_upper_bounds(
    min_angles: np.ndarray, min_norms: np.ndarray, max_norms: np.ndarray
) -> np.ndarray:
    """Return projection upper bounds for vectors in the given norm ranges at angles of at least ``min_angles``."""
    cosines = np.cos(np.maximum(min_angles, 0)) + _BOUND_TOLERANCE
    return np.maximum(cosines * min_norms, cosines * max_norms)


def _choose_pivots(directions: np.ndarray, max_pivots: int) -> np.ndarray:
    """Refine up to ``max_pivots`` distinct directions with spherical k-means, then append a pivot for zero vectors."""
    _, first_indices = np.unique(directions, axis=0, return_index=True)
    pivots = directions[np.sort(first_indices)[:max_pivots]]
    for _ in range(5):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (directions @ pivots.T).argmax(axis=1), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > _BOUND_TOLERANCE)
    return np.vstack([pivots, np.eye(1, pivots.shape[1], pivots.shape[1] - 1)])


def _assign_to_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest ``pivot``, its ``angle`` to that pivot, and its ``norm``."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, norms = _directions_and_norms(
                to_padded_matrix(batch["vector"], pivots.shape[1] - 1)
            )
            cosines = directions @ pivots.T
            new_columns = [
                cosines.argmax(axis=1),
                np.arccos(cosines.max(axis=1).clip(-1, 1)),
                norms,
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                ["id", "vector", "pivot", "angle", "norm"],
            )

    return df.mapInArrow(
        assign_batches,
        "id long, vector array<long>, pivot long, angle double, norm double",
    )


def _with_score_lower_bounds(
    queries: DataFrame, seed_vectors: np.ndarray, k: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best projection.

    Uses the (k + 1)-th best seed vector because the query itself may be one of the seeds.
    """
    seed_directions, seed_norms = _directions_and_norms(seed_vectors)

    def add_lower_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_directions, query_norms = _directions_and_norms(
                to_padded_matrix(batch["vector"], seed_directions.shape[1] - 1)
            )
            lower_bounds = np.full(len(query_directions), -np.inf)
            for start in range(
                0,
                len(query_directions) if len(seed_norms) > k else 0,
                _QUERY_BATCH_SIZE,
            ):
                chunk = slice(start, start + _QUERY_BATCH_SIZE)
                lower_bounds[chunk] = np.partition(
                    (query_directions[chunk] @ seed_directions.T - _BOUND_TOLERANCE)
                    * seed_norms,
                    -k - 1,
                    axis=1,
                )[:, -k - 1]
            # Scores clamped to the 64-bit limits tie, so the lower bound must not distinguish between them.
            limits = (1 - _BOUND_TOLERANCE) * LONG_MAX / np.maximum(query_norms, 1)
            lower_bounds = np.where(
                lower_bounds > -limits, np.minimum(lower_bounds, limits), -np.inf
            )
            yield batch.append_column("floor", pa.array(lower_bounds))

    return queries.mapInArrow(
        add_lower_bounds, f"{queries.schema.toDDL()}, floor double"
    )


def plan_routes(
    pivots: np.ndarray,
    query_cells: list[Row],
    data_cells: list[Row],
    query_rows: int,
    data_rows: int,
) -> tuple[list[dict], list[dict]]:
    """Merge neighbouring query cells into groups and determine which data cells each group must scan.

    Each cell summary has a ``pivot``, a row count (``rows``) and an angular ``radius``. Query cells also have their
    minimum ``floor``; data cells have an id (``cell``) and a norm range (``shortest`` to ``longest``).

    Returns one membership per query cell and one route per group and required data cell. A route holds the minimum
    ``floor`` of the queries that need the cell and a lower bound (``gap``) on their angle to its pivot. These two
    values are used to filter individual vectors.
    """
    pivot_angles = _pairwise_angles(pivots, pivots)
    cell_stats = {
        name: np.array([cell[name] for cell in data_cells])
        for name in data_cells[0].asDict()
    }
    unassigned = {cell.pivot: cell for cell in query_cells}
    memberships = []
    routes = []
    while unassigned:
        group, members, n_rows = min(unassigned), [], 0
        for pivot_id in sorted(
            unassigned,
            key=lambda pivot_id: (pivot_id != group, pivot_angles[group, pivot_id]),
        ):
            if members and n_rows + unassigned[pivot_id].rows > query_rows:
                break
            members.append(unassigned.pop(pivot_id))
            n_rows += members[-1].rows

        min_angles = np.array(
            [
                pivot_angles[member.pivot, cell_stats["pivot"]] - member.radius
                for member in members
            ]
        )
        lower_bounds = np.array([[member.floor] for member in members])
        can_match = (
            _projection_upper_bounds(
                min_angles - cell_stats["radius"],
                cell_stats["shortest"],
                cell_stats["longest"],
            )
            >= lower_bounds
        )
        is_required = can_match.any(axis=0)
        min_angles, lower_bounds = (
            np.where(can_match, values, np.inf).min(axis=0)[is_required].tolist()
            for values in (min_angles, lower_bounds)
        )
        grid = {
            "group": group,
            "query_blocks": -(-n_rows // query_rows),
            "data_blocks": -(-int(cell_stats["rows"][is_required].sum()) // data_rows),
        }
        memberships += [grid | {"pivot": member.pivot} for member in members]
        for cell, min_angle, lower_bound in zip(
            cell_stats["cell"][is_required].tolist(), min_angles, lower_bounds
        ):
            routes.append(grid | {"cell": cell, "gap": min_angle, "floor": lower_bound})
    return memberships, routes


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` scores in one tile that meet its lower bound, breaking ties by smaller id."""
    queries, data, dim = (
        queries.sort_by("pivot"),
        data.sort_by("id"),
        pivots.shape[1] - 1,
    )
    query_ids, norms, lower_bounds = (
        queries[name].to_numpy() for name in ("id", "norm", "floor")
    )
    stats_table = data.group_by(["cell", "pivot"]).aggregate(
        [("angle", "max"), ("norm", "min"), ("norm", "max")]
    )
    cell_stats = dict(
        zip(
            stats_table.column_names, map(np.array, stats_table.sort_by("cell").columns)
        )
    )
    data_ids = data["id"].to_numpy()
    cell_indices = np.searchsorted(cell_stats["cell"], data["cell"].to_numpy())
    query_matrix = to_padded_matrix(queries["vector"], dim)
    data_matrix = to_padded_matrix(data["vector"], dim)
    data_floats = data_matrix.astype(float)
    max_abs_value = np.abs(data_floats).max(initial=0)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        chunk_ids = query_ids[chunk]
        chunk_vectors = query_matrix[chunk]
        chunk_bounds = lower_bounds[chunk, None]
        min_angles = (
            _pairwise_angles(_directions_and_norms(chunk_vectors)[0], pivots)[
                :, cell_stats["pivot"]
            ]
            - cell_stats["angle_max"]
        )
        candidates = np.flatnonzero(
            (
                _projection_upper_bounds(
                    min_angles, cell_stats["norm_min"], cell_stats["norm_max"]
                )
                >= chunk_bounds
            ).any(axis=0)[cell_indices]
        )
        if not len(candidates):
            continue
        if (
            np.abs(chunk_vectors.astype(float)).sum(axis=1).max() * max_abs_value
            < 2**53
        ):
            scores = (chunk_vectors @ data_floats[candidates].T).astype(np.int64)
        else:
            scores = np.clip(
                chunk_vectors.astype(object) @ data_matrix[candidates].T.astype(object),
                -LONG_MAX,
                LONG_MAX,
            ).astype(np.int64)
        is_eligible = (chunk_ids[:, None] != data_ids[candidates]) & (
            scores >= chunk_bounds * np.maximum(norms[chunk, None], 1)
        )
        scores[chunk_ids[:, None] == data_ids[candidates]] = LONG_MIN
        kth_index = max(len(candidates) - k, 0)
        kth_score = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        above_kth = scores > kth_score
        tied = scores == kth_score
        tied &= np.cumsum(tied, axis=1, dtype=np.int32) <= k - above_kth.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero((above_kth | tied) & is_eligible)
        results.append(
            np.array(
                [chunk_ids[rows], data_ids[candidates[columns]], scores[rows, columns]]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    pivots: int = 256,
    query_rows: int = 2048,
    data_rows: int = 16_384,
    bands: int = 4,
) -> DataFrame:
    """Return each query's top ``k`` inner products with ``data`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Self-matches are excluded, ties are broken by
    smaller id, and all candidates are returned if there are fewer than ``k``. Each query group and its data are
    processed in tiles of about ``query_rows`` by ``data_rows``, which spreads a skewed cell across many tasks. The
    ``pivots`` and the boundaries of the norm ``bands`` are derived from a sample of 16 vectors per pivot. The size of
    all collected or broadcast data is bounded in terms of ``pivots``, ``bands`` and ``k``. None of the four tuning
    parameters affects the result.

    Rows with a null id, vector or vector element are dropped. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    spark = data.sparkSession
    vector = F.col("vector")
    norm = F.col("norm")
    angle = F.col("angle")
    prepare_checkpoint_dir(spark)
    queries, data = (
        df.select(F.col("vec_id").cast("long").alias("id"), vector.cast("array<long>"))
        .filter(F.col("id").isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
        .checkpoint()
        for df in (queries, data)
    )
    n_data, data_dim = data.agg(F.count("*"), F.max(F.size(vector))).first()
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size(vector))).first()
    if not n_data or not n_queries:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(data_dim, query_dim)

    sample_size = pivots * _SAMPLES_PER_PIVOT
    sample_key = F.pmod(F.xxhash64("id"), F.lit(n_data))
    sample = (
        data.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()
    )
    directions, norms = _directions_and_norms(to_padded_matrix(sample["vector"], dim))
    pivot_vectors = _choose_pivots(directions, pivots)
    band = sum(
        (norm > boundary).cast("long")
        for boundary in np.quantile(norms, np.arange(1, bands) / bands).tolist()
    )
    data = (
        _assign_to_pivots(data, pivot_vectors)
        .withColumn("cell", F.col("pivot") * bands + band)
        .checkpoint()
    )

    projection_window = Window.partitionBy("pivot").orderBy(
        F.desc(norm * F.cos(angle)), "id"
    )
    seed_vectors = data.select(
        vector, F.row_number().over(projection_window).alias("place")
    ).filter(F.col("place") <= k + 1)
    queries = _with_score_lower_bounds(
        _assign_to_pivots(queries, pivot_vectors),
        to_padded_matrix(seed_vectors.toArrow()["vector"], dim),
        k,
    )
    queries = queries.checkpoint()

    cell_aggs = [F.count("*").alias("rows"), F.max(angle).alias("radius")]
    query_cells = queries.groupBy("pivot").agg(
        *cell_aggs, F.min("floor").alias("floor")
    )
    data_cells = data.groupBy("cell", "pivot").agg(
        *cell_aggs, F.min(norm).alias("shortest"), F.max(norm).alias("longest")
    )
    memberships, routes = (
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in plan_routes(
            pivot_vectors,
            query_cells.collect(),
            data_cells.collect(),
            query_rows,
            data_rows,
        )
    )

    tile_keys = ["group", "query_block", "data_block"]
    tiled_queries = (
        queries.join(memberships, "pivot")
        .withColumn("query_block", F.pmod(F.xxhash64("id"), F.col("query_blocks")))
        .withColumn(
            "data_block", F.explode(F.sequence(F.lit(0), F.col("data_blocks") - 1))
        )
        .select(*tile_keys, "id", "vector", "pivot", "norm", "floor")
    )
    tiled_data = (
        data.join(routes, "cell")
        .filter(
            norm
            * (F.cos(F.greatest(F.col("gap") - angle, F.lit(0.0))) + _BOUND_TOLERANCE)
            >= F.col("floor")
        )
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
        )
        .withColumn("data_block", F.pmod(F.xxhash64("id"), F.col("data_blocks")))
        .select(*tile_keys, "id", "vector", "cell", "pivot", "angle", "norm")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiled_queries.groupBy(tile_keys)
        .cogroup(tiled_data.groupBy(tile_keys))
        .applyInArrow(
            lambda query_block, data_block: _top_k_in_tile(
                query_block, data_block, pivot_vectors, k
            ),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner product neighbours of every twentieth embedding, after quantizing to steps of 1/64."""
    embedding = F.col("embedding").cast("array<double>")
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .filter(F.forall(embedding, lambda x: F.abs(x) < float("inf")))
        .select(
            "vec_id", F.transform(embedding, lambda x: F.floor(64 * x)).alias("vector")
        )
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
