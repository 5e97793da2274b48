"""Mine hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Candidates are sorted along a Hilbert curve to cluster similar vectors, and written as Parquet files in which every row
group is one *block*. A block's zone map stores the minimum and maximum of each dimension. Interval arithmetic turns
that bounding box into bounds on an anchor's score with any row in the block.

Both searches are top-k queries within a score *window*: positives at or above a lower bound from the anchor's own
block, and negatives just below each positive. A block is read only if its bounds overlap a window, and a window narrows
as its top k fills up. This pruning only reduces I/O and never changes the result. Candidates are shuffled once, for the
sort; after that a task receives one group of neighbouring anchors and the zone maps of one file, and reads only the row
groups it needs.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.tokens import to_arrow_uri
from tickloom.llm.vectors import (
    LONG_MAX,
    LONG_MIN,
    to_fixed_point,
    to_padded_matrix,
    inner_products,
    to_lists,
    to_clipped_matrix,
    drop_null_vectors,
)
from tickloom.sources.storage import prepare_checkpoint_dir, create_scratch_dir

# Hilbert curve resolution: each dimension is divided into 2 ** _HILBERT_BITS cells.
_HILBERT_BITS = 5

# Sample size and vectors per bounding box used to fit the Hilbert grid. All vectors are then mapped onto that grid.
_GRID_SAMPLE, _SAMPLE_BOX = 4096, 16

_ANCHOR_TYPE = pa.struct(
    {
        "anchor_id": pa.int64(),
        "label": pa.int64(),
        "vector": pa.list_(pa.int64()),
        "floor": pa.int64(),
    }
)
_BLOCK_METADATA_SCHEMA = (
    "file string, block long, min_label long, max_label long, low array<long>, high array<long>, "
    "anchors array<struct<anchor_id long, label long, vector array<long>, floor long>>"
)
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class PartitionLayout:
    """Partition sizes for the search. They bound memory per task and never change the result.

    Attributes:
        block_rows: candidates per row group. Smaller blocks give tighter bounding boxes but more zone maps.
        file_blocks: row groups per file.
        group_anchors: anchors per group; each group searches a file as one batch.
    """

    block_rows: int = 512
    file_blocks: int = 512
    group_anchors: int = 2048


class CandidateBlocks(NamedTuple):
    """Metadata for the candidate files written by ``write_candidate_blocks``.

    Attributes:
        uri: the directory containing the files.
        zones: one zone map per block, with ``file``, ``file_no``, the row group index, and label and vector ranges.
        anchors: ``anchor_id``, ``label``, ``vector``, ``group``, and ``floor``, a lower bound on its positives' scores.
    """

    uri: str
    width: int
    zones: DataFrame
    files: int
    anchors: DataFrame
    groups: int


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` as big-endian bytes (Skilling, 2004).

    Coordinates have ``bits`` bits, at most 8. From the coarsest level down, each dimension's bit either inverts the
    lower bits of the first dimension or swaps them with its own. The interleaved bits are then the Gray-coded index.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


def score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum inner product of each of ``vectors`` with any point in each bounding box."""
    split_by_sign = np.hstack([vectors.clip(min=0), vectors.clip(max=0)])
    return inner_products(split_by_sign, np.hstack([low, high])), inner_products(
        split_by_sign, np.hstack([high, low])
    )


def _hilbert_keys_on_grid(
    matrix: np.ndarray, origin: np.ndarray, side_length: int
) -> np.ndarray:
    """Compute ``hilbert_keys`` on a cubic grid. Vectors outside the grid are clipped to the nearest cell."""
    return hilbert_keys(
        ((matrix - origin).clip(0, side_length - 1) << _HILBERT_BITS) // side_length,
        _HILBERT_BITS,
    )


def _fit_grid(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the origin and side length of the grid whose Hilbert order gives ``sample`` the tightest bounding boxes.

    The curve splits clusters that straddle the middle of the grid, so several midpoint positions are tried.
    """
    low = sample.min(axis=0)
    span = int(np.ptp(sample, axis=0).max()) + 1

    def total_box_extent(grid: tuple[np.ndarray, int]) -> int:
        ordered = sample[np.lexsort(_hilbert_keys_on_grid(sample, *grid).T[::-1])]
        starts = range(0, len(sample), _SAMPLE_BOX)
        return (
            np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(ordered, starts)
        ).sum()

    return min(
        [(low, span), (low, span + span // 3), (low - span // 3, span + span // 3)],
        key=total_box_extent,
    )


def _sort_by_hilbert_key(df: DataFrame, width: int) -> DataFrame:
    """Sort ``df`` along the Hilbert curve. Identical vectors are spread across partitions by id to avoid skew."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(df.count()))
    sample = (
        df.filter(hash_bucket < 2 * _GRID_SAMPLE)
        .orderBy(hash_bucket, "vec_id")
        .limit(_GRID_SAMPLE)
        .toArrow()
    )
    grid = _fit_grid(to_clipped_matrix(sample["vector"], width))

    @F.arrow_udf("binary")
    def compute_hilbert_key(vectors: pa.Array) -> pa.Array:
        keys = _hilbert_keys_on_grid(to_clipped_matrix(vectors, width), *grid)
        return pa.Array.from_buffers(
            pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
        ).cast(pa.binary())

    keyed_df = df.withColumn("key", compute_hilbert_key("vector"))
    return (
        keyed_df.repartitionByRange("key", "vec_id")
        .sortWithinPartitions("key", "vec_id")
        .drop("key")
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of ``batch_size`` rows; the last may be smaller."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        aligned_rows = table.num_rows // batch_size * batch_size
        yield from (
            table.slice(offset, batch_size)
            for offset in range(0, aligned_rows, batch_size)
        )
        remainder = list(filter(len, table.slice(aligned_rows).to_batches()))
    if remainder:
        yield pa.Table.from_batches(remainder)


def write_candidate_blocks(
    candidates: DataFrame,
    width: int,
    output_dir: str,
    positives: int,
    layout: PartitionLayout = PartitionLayout(),
) -> CandidateBlocks:
    """Write ``candidates`` to ``output_dir`` as Parquet row groups in Hilbert order.

    ``candidates`` has ``vec_id``, ``label``, ``vector`` and ``is_anchor`` columns. Each task attempt uses unique file
    names, and the zone maps reference only the files of successful attempts.
    """
    uri = to_arrow_uri(candidates.sparkSession, output_dir)
    file_schema = pa.schema(
        {"vec_id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.int64())}
    )

    def write_block(writer: pq.ParquetWriter, block: pa.Table) -> dict:
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        labels = block["label"].to_numpy()
        matrix = to_clipped_matrix(block["vector"], width)
        writer.write_table(
            pa.table([ids, labels, to_lists(matrix)], schema=file_schema),
            row_group_size=len(ids),
        )

        anchor_idx = np.flatnonzero(block["is_anchor"].to_numpy())
        is_positive = (labels[anchor_idx, None] == labels) & (
            ids[anchor_idx, None] != ids
        )
        scores = np.sort(
            np.where(is_positive, inner_products(matrix[anchor_idx], matrix), LONG_MIN)
        )
        min_scores = (
            scores[:, -positives]
            if len(ids) >= positives
            else np.full(len(anchor_idx), LONG_MIN)
        )
        anchors = pa.StructArray.from_arrays(
            [
                ids[anchor_idx],
                labels[anchor_idx],
                to_lists(matrix[anchor_idx]),
                min_scores,
            ],
            fields=_ANCHOR_TYPE,
        )
        return {
            "min_label": [labels.min()],
            "max_label": [labels.max()],
            "low": [matrix.min(axis=0)],
            "high": [matrix.max(axis=0)],
            "anchors": pa.ListArray.from_arrays([0, len(anchor_idx)], anchors),
        }

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        blocks = _rebatch(batches, layout.block_rows)
        for file_idx, first_block in enumerate(blocks):
            file_name = f"part-{partition_id:08d}-{file_idx:05d}-{attempt_id}.parquet"
            with pq.ParquetWriter(
                f"{root}/{file_name}", file_schema, filesystem=file_system
            ) as writer:
                for block_idx, block in enumerate(
                    chain([first_block], islice(blocks, layout.file_blocks - 1))
                ):
                    yield pa.record_batch(
                        {"file": [file_name], "block": [block_idx]}
                        | write_block(writer, block)
                    )

    block_metadata = (
        _sort_by_hilbert_key(candidates, width)
        .mapInArrow(write_partition, _BLOCK_METADATA_SCHEMA)
        .checkpoint()
    )

    # File names sort in Hilbert order. The unpartitioned window holds only one row per file.
    file_window = Window.orderBy("file")
    n_anchors = F.col("n_anchors")
    files = (
        block_metadata.groupBy("file")
        .agg(F.sum(F.size("anchors")).alias("n_anchors"))
        .withColumn("file_no", F.row_number().over(file_window) - 1)
        .withColumn("anchors_before", F.sum(n_anchors).over(file_window) - n_anchors)
        .checkpoint()
    )
    n_files, total_anchors = files.agg(F.count("*"), F.sum(n_anchors)).first()
    global_idx = (
        F.col("anchors_before")
        + F.row_number().over(Window.partitionBy("file").orderBy("block", "anchor_id"))
        - 1
    )
    anchors = (
        block_metadata.select("file", "block", F.inline("anchors"))
        .join(files, "file")
        .select(
            *_ANCHOR_TYPE.names,
            F.floor(global_idx / layout.group_anchors).cast("int").alias("group"),
        )
        .checkpoint()
    )
    zone_maps = block_metadata.drop("anchors").join(
        files.select("file", "file_no"), "file"
    )
    return CandidateBlocks(
        uri,
        width,
        zone_maps,
        n_files,
        anchors,
        max(-(-total_anchors // layout.group_anchors), 1),
    )


def _top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their ``ids``. Ties go to the earlier column. Mutates ``scores``."""
    row_idx = np.arange(len(scores))
    top_scores = []
    columns = []
    for _ in range(k):
        columns.append(scores.argmax(axis=1))
        top_scores.append(scores[row_idx, columns[-1]])
        scores[row_idx, columns[-1]] = LONG_MIN
    return np.column_stack(top_scores), ids[np.column_stack(columns)]


def search_file(
    file: pq.ParquetFile,
    zone_maps: pa.Table,
    anchors: pa.Table,
    width: int,
    k: int,
    same_label: bool,
) -> pa.Table:
    """Return one file's top ``k`` rows for each of the anchors' ``windows``, with scores from ``least`` to ``most``.

    Blocks are scanned in descending order of their mean upper bound. Blocks that cannot contribute to any window are
    skipped without being read.
    """
    windows = anchors["windows"].combine_chunks()
    anchor_idx = windows.value_parent_indices().to_numpy()
    window_ids, min_scores, max_scores = (
        field.to_numpy() for field in windows.flatten().flatten()
    )
    anchor_ids = anchors["anchor_id"].to_numpy()
    labels = anchors["label"].to_numpy()[:, None]
    vectors = to_padded_matrix(anchors["vector"], width)

    lower_bounds, upper_bounds = score_bounds(
        vectors,
        to_padded_matrix(zone_maps["low"], width),
        to_padded_matrix(zone_maps["high"], width),
    )
    min_label = zone_maps["min_label"].to_numpy()
    max_label = zone_maps["max_label"].to_numpy()
    if same_label:
        may_match = (min_label <= labels) & (labels <= max_label)
    else:
        may_match = (min_label != labels) | (labels != max_label)

    top_scores = np.full((len(anchor_idx), k), LONG_MIN)
    top_ids = np.zeros((len(anchor_idx), k), np.int64)
    for zone in np.argsort(-upper_bounds.mean(axis=0)):
        thresholds = np.maximum(min_scores, top_scores[:, -1]).clip(min=LONG_MIN + 1)
        active_windows = np.flatnonzero(
            may_match[anchor_idx, zone]
            & (upper_bounds[anchor_idx, zone] >= thresholds)
            & (lower_bounds[anchor_idx, zone] <= max_scores)
        )
        if not len(active_windows):
            continue
        block = file.read_row_group(zone_maps["block"][zone].as_py(), use_threads=False)
        ids, (active_anchors, score_rows) = block["vec_id"].to_numpy(), np.unique(
            anchor_idx[active_windows], return_inverse=True
        )
        scores = inner_products(
            vectors[active_anchors], to_padded_matrix(block["vector"], width)
        )
        fails_label_filter = (
            labels[active_anchors] == block["label"].to_numpy()
        ) != same_label
        scores[fails_label_filter | (anchor_ids[active_anchors, None] == ids)] = (
            LONG_MIN
        )

        meets_threshold = scores.max(axis=1)[score_rows] >= thresholds[active_windows]
        active_windows = active_windows[meets_threshold]
        scores = scores[score_rows[meets_threshold]]
        scores[
            (scores < thresholds[active_windows, None])
            | (scores > max_scores[active_windows, None])
        ] = LONG_MIN
        scores, ids = map(
            np.hstack,
            zip(
                (top_scores[active_windows], top_ids[active_windows]),
                _top_k(scores, ids, k),
            ),
        )
        order = np.lexsort((ids, ~scores))[:, :k]
        top_scores[active_windows], top_ids[active_windows] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)

    window_idx, rank = np.nonzero(top_scores > LONG_MIN)
    columns = [
        anchor_ids[anchor_idx[window_idx]],
        window_ids[window_idx],
        max_scores[window_idx],
        top_ids[window_idx, rank],
        top_scores[window_idx, rank],
    ]
    return pa.table(columns, ["anchor_id", "window_id", "most", "vec_id", "score"])


def top_k_in_score_windows(
    blocks: CandidateBlocks, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` candidates in each of the anchors' ``windows``, with ``rank``. Ties go to the smaller id."""
    uri, width = blocks.uri, blocks.width

    def search_group(anchor_group: pa.Table, zone_maps: pa.Table) -> pa.Table:
        file_system, root = FileSystem.from_uri(uri)
        with pq.ParquetFile(
            f"{root}/{zone_maps['file'][0]}", filesystem=file_system
        ) as file:
            return search_file(file, zone_maps, anchor_group, width, k, same_label)

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Set the partition count explicitly: Spark would size tasks by shuffle bytes, which excludes the blocks they read.
    n_partitions = min(
        blocks.files * blocks.groups,
        16 * anchors.sparkSession.sparkContext.defaultParallelism,
    )
    cogroup_keys = ["group", "file_no"]
    anchor_groups = anchors.withColumn(
        "file_no", explode_range(blocks.files)
    ).repartition(n_partitions, *cogroup_keys)
    zone_maps = blocks.zones.withColumn(
        "group", explode_range(blocks.groups)
    ).repartition(n_partitions, *cogroup_keys)
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        anchor_groups.groupBy(cogroup_keys)
        .cogroup(zone_maps.groupBy(cogroup_keys))
        .applyInArrow(
            search_group,
            "anchor_id long, window_id long, most long, vec_id long, score long",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    ``vectors`` has ``vec_id``, an integer ``label`` and an integer array ``vector``; ``is_anchor`` is a predicate on
    those columns. A score is the inner product with the anchor. An anchor's positives are the top ``positives`` other
    rows with the same label. Each positive is paired with the top ``negatives`` rows of other labels that score from
    ``min_percent`` to 100 percent of its score, so a positive scoring below 0 gets none. Ties go to the smaller id, and
    if too few rows qualify, all of them are used.

    Rows with a null id, label, vector or vector component are dropped. Rows are deduplicated by id, keeping the
    greatest vector and then label. Short vectors are zero-padded, and components are clipped to ``max_safe_component``.
    Other columns are ignored, and empty input returns no rows.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent < 100:
        raise ValueError(
            "positives and negatives must be at least 1, and min_percent at least 0 and below 100"
        )
    spark = vectors.sparkSession
    prepare_checkpoint_dir(spark)
    candidates = (
        drop_null_vectors(vectors)
        .dropna()
        .groupBy("vec_id")
        .agg(F.max(F.struct("vector", "label")).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
        .checkpoint()
    )
    width = candidates.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], _TRIPLET_SCHEMA)
    blocks = write_candidate_blocks(
        candidates,
        max(width, 1),
        create_scratch_dir(spark, "candidates"),
        positives,
        layout,
    )

    def build_score_window(
        window_id: Column, min_score: Column, max_score: Column
    ) -> Column:
        return F.struct(window_id, min_score, max_score).cast(
            "struct<id long, least long, most long>"
        )

    positive_windows = F.array(
        build_score_window(F.lit(0), F.col("floor"), F.lit(LONG_MAX))
    )
    score = F.col("score")
    negative_window = build_score_window(
        F.col("vec_id"), F.ceil(score.cast("decimal(20,0)") * min_percent / 100), score
    )
    anchors_with_windows = (
        top_k_in_score_windows(
            blocks,
            blocks.anchors.withColumn("windows", positive_windows),
            positives,
            same_label=True,
        )
        .groupBy("anchor_id")
        .agg(F.collect_list(negative_window).alias("windows"))
        .join(blocks.anchors, "anchor_id")
        .checkpoint()
    )
    return top_k_in_score_windows(
        blocks, anchors_with_windows, negatives, same_label=False
    ).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("most").alias("positive_score"),
        score.alias("negative_score"),
    )


def embedding_hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine hard negatives for every ``anchor_every``-th embedding id, with components quantized to steps of 1/256."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.withColumn("vector", to_fixed_point("embedding", 256))
    return mine_hard_negatives(vectors, F.col("vec_id") % anchor_every == 0)
