"""Near-duplicate document clustering using MinHash LSH with tensored banding and exact candidate verification.

Standard banding needs eight independent minhashes per hash table. Here each document gets 32 half-bands of four
minhashes, each hashed to a half key, and every pair of half keys forms the key of one table: 496 tables from 128
minhashes instead of 3,968. The false negative rate for a pair at the threshold is about one in a million.

Only connectivity is needed, so the job never materializes all pairs in a bucket:

1. Deduplicate documents with identical shingle sets.
2. Group documents that share a table key and have similar sketches into *candidate components*.
3. Within each component, verify *candidate pairs* (those sharing a table key) against their full shingle sets.

Steps 2 and 3 first connect most of a large cluster in a linear pass. Candidates that remain unconnected are compared
in bounded-size tiles, each emitting only enough edges to connect its matches. A shingle set is shuffled only to tiles
that may contain one of its candidates, so a long chain of loosely similar texts takes linear time.

Rows are often joined with an aggregate on the same key. The aggregate is materialized first, because Spark's skew join
optimization applies only when both sides of the join come directly from a shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import (
    WHITE_SPACE,
    ngram_hashes,
    mix64,
    slice_batches,
    split_words,
    get_bytes_and_offsets,
)
from tickloom.operators.timelines import MAX_BROADCAST_ROWS
from tickloom.sources.storage import prepare_checkpoint_dir, create_scratch_dir

# Fixed weight added to each document's shingle count, to limit the number of short documents per block.
_DOCUMENT_OVERHEAD = 1000

# Above this many candidate pairs per set in a tile, one matrix product is cheaper than pairwise intersections.
_HOT_BUCKET_PAIRS = 8

# Takes a tile's member payloads (probes first) and the probe count. Returns a boolean probe-by-member match matrix.
Matcher = Callable[[Sequence[bytes], int], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        min_percent: minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        half_keys: number of half keys per document. Higher values improve recall.
        block_weight: target shingle count per side of a tile. Bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 32
    block_weight: int = 1_000_000

    def __post_init__(self) -> None:
        if not 40 <= self.min_percent <= 100:
            raise ValueError("min_percent must be at least 40 and at most 100")

    @property
    def minhashes(self) -> int:
        """Signature length, using the largest half-band with at least a 40% collision rate at the threshold."""
        return self.half_keys * max(
            size for size in range(1, 9) if (self.min_percent / 100) ** size >= 0.4
        )

    @property
    def min_agreement(self) -> float:
        """Minimum number of equal minhashes: six standard deviations below the expected count at the threshold."""
        threshold = self.min_percent / 100
        return self.minhashes * threshold - 6 * math.sqrt(
            self.minhashes * threshold * (1 - threshold)
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    shingles, sets = ngram_hashes(hashes, width), []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                    )
                ]
            )
    return sets


def _compute_signatures(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash signatures and half keys of ``sets``, one row per set."""
    multipliers = mix64(np.arange(1, similarity.minhashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    signatures = np.zeros((len(sets), len(multipliers)), np.uint64)
    signatures[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(values * factor, offsets) for factor in multipliers]
    )

    halves = mix64(np.arange(1, similarity.half_keys + 1, dtype=np.uint64))
    for chunk in np.hsplit(signatures, len(multipliers) // similarity.half_keys):
        halves = mix64(halves + chunk)
    return signatures, halves


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest, half keys and sketch (one byte per minhash)."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            signatures, halves = _compute_signatures(sets, similarity)
            half_offsets = np.arange(
                0, halves.size + 1, similarity.half_keys, dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "halves": pa.ListArray.from_arrays(
                        half_offsets, halves.ravel().view(np.int64)
                    ),
                    "sketch": [
                        row.tobytes() for row in mix64(signatures).astype(np.uint8)
                    ],
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, halves array<long>, sketch binary",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, in bounded chunks, into star graphs with the same connectivity."""
    for chunk in batched(batches, 200):
        nodes, endpoints = np.unique(
            np.hstack([np.array(batch.columns) for batch in chunk]), return_inverse=True
        )
        parents = np.arange(len(nodes))
        while (parents[endpoints[0]] != parents[endpoints[1]]).any():
            np.minimum.at(
                parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
            )
            while (parents[parents] != parents).any():
                parents = parents[parents]
        is_child = parents != np.arange(len(nodes))
        yield pa.record_batch(
            {"doc_id": nodes[is_child], "root": nodes[parents[is_child]]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given (``doc_id``, ``root``) edges, set each document's ``root`` to the minimum id in its connected component.

    Roots have no output row of their own. Each task contracts about ``edges_per_task`` edges locally, then large-star
    and small-star steps (Kiveris et al., 2014) merge across partitions until every component is a star. Each step is a
    partial aggregation and a join, so the edges of a high-degree node are never collected in a single task.
    """
    spark = edges.sparkSession
    doc_id = F.col("doc_id")
    root = F.col("root")
    min_root = F.col("lowest")
    scratch_dir = create_scratch_dir(spark, "components")
    iteration = 0
    edges = edges.select(doc_id, root).checkpoint()
    n_partitions = edges.count() // edges_per_task + 1
    edges = edges.coalesce(n_partitions)
    while True:
        # Unlike a checkpoint, a Parquet round trip resets Spark's size estimate, which each join here would square.
        edges.mapInArrow(_contract_edges, "doc_id long, root long").write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        edges = spark.read.schema("doc_id long, root long").parquet(
            f"{scratch_dir}/{iteration}"
        )
        unconverged_nodes = (
            edges.select(F.posexplode(F.array(root, doc_id)).alias("is_member", "node"))
            .groupBy("node")
            .agg(F.max("is_member").alias("is_member"), F.count("*").alias("links"))
            .where((F.col("is_member") == 1) & (F.col("links") > 1))
        )
        if unconverged_nodes.count() == 0:
            return edges
        edges.groupBy("doc_id").agg(F.min(root)).toDF("root", "lowest").write.parquet(
            f"{scratch_dir}/above-{iteration}"
        )
        parents = spark.read.schema("root long, lowest long").parquet(
            f"{scratch_dir}/above-{iteration}"
        )
        edges = edges.join(parents, "root", "left").select(
            doc_id, F.coalesce(min_root, root).alias("root")
        )
        edges = (
            edges.join(
                edges.groupBy("doc_id").agg(F.min(root).alias("lowest")), "doc_id"
            )
            .select(
                F.when(root == min_root, doc_id).otherwise(root).alias("doc_id"),
                min_root.alias("root"),
            )
            .distinct()
        )
        iteration += 1


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign a ``block`` to each member of every ``group`` that has more than one root.

    ``in_crowd`` flags members of the group's largest component by weight. That component's ``crowd_blocks`` are
    numbered after the ``other_blocks``.
    """
    weight = F.col("weight")
    multi_root_groups = (
        members.groupBy("group", "root")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct(weight, "root"))["root"].alias("crowd"),
            F.ceil(F.max(weight) / block_weight).alias("crowd_blocks"),
            F.ceil((F.sum(weight) - F.max(weight)) / block_weight).alias(
                "other_blocks"
            ),
        )
        .where(F.col("other_blocks") > 0)
        .checkpoint()
    )
    in_largest = F.col("root") == F.col("crowd")
    n_largest_blocks = F.col("crowd_blocks")
    n_other_blocks = F.col("other_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_largest, n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
    ).otherwise(F.pmod(doc_hash, n_other_blocks))
    return members.join(multi_root_groups, "group").withColumns(
        {"in_crowd": in_largest, "block": block}
    )


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of distinct ``block`` and ``partner``. Members of the lower block are probes."""
    block, partner = F.col("block"), F.col("partner")
    tile = F.xxhash64("group", F.least(block, partner), F.greatest(block, partner))
    return block_pairs.where(block != partner).select(
        tile.alias("tile"), "doc_id", "root", (block < partner).alias("probe")
    )


def _build_cross_component_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering every pair of ``group`` members with different roots, with one of the two as a ``probe``.

    Members of the group's largest component are never compared with each other, so the cost is linear for a large
    component with only a few documents outside it.
    """
    n_partners = F.col("other_blocks") + F.when(F.col("in_crowd"), 0).otherwise(
        F.col("crowd_blocks")
    )
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    return _assign_tiles(
        _assign_blocks(members, block_weight).withColumn("partner", partner)
    )


def _build_candidate_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering pairs of ``group`` members that have different roots and share at least two ``halves``.

    A member is paired only with blocks that contain at least two of its half keys. Blocks of the largest component are
    never paired with each other. Members outside that component are also compared within their own block.
    """
    in_largest = F.col("in_crowd")
    member_cols = ["group", "doc_id", "root", "block"]
    block_members = (
        _assign_blocks(members, block_weight)
        .select(*member_cols, in_largest, "halves")
        .checkpoint()
    )
    member_keys = block_members.select(
        *member_cols, in_largest, F.explode("halves").alias("half")
    )
    allowed_flags = F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest)))
    partner_keys = member_keys.select(
        "group",
        "half",
        F.col("block").alias("partner"),
        allowed_flags.alias("in_crowd"),
    ).distinct()
    block_pairs = (
        member_keys.join(partner_keys.checkpoint(), ["group", "half", "in_crowd"])
        .where(F.col("block") != F.col("partner"))
        .groupBy(*member_cols, "partner")
        .count()
        .where(F.col("count") >= 2)
    )
    intra_block_tiles = block_members.where(~in_largest).select(
        F.xxhash64("group", "block", "block"), "doc_id", "root", F.lit(True)
    )
    return _assign_tiles(block_pairs).union(intra_block_tiles)


def _match_within_tiles(
    tiles: DataFrame, payloads: DataFrame, match: Matcher
) -> DataFrame:
    """Compare each tile's probes with all its members, and return edges between roots that connect all matches."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch))
        edges = set()
        schema = pa.schema({"doc_id": pa.int64(), "root": pa.int64()})
        for _, tile in groupby(rows, itemgetter(0)):
            _, probe_flags, roots, members = zip(*tile)
            roots = np.array(roots)
            matches = match(members, sum(probe_flags))
            for probe in np.flatnonzero(
                (matches & (roots != roots[: len(matches), None])).any(axis=1)
            ):
                probe_root = int(roots[probe])
                if matched_roots := set(
                    roots[matches[probe] & (roots != probe_root)].tolist()
                ):
                    min_root, *merged_roots = sorted([probe_root, *matched_roots])
                    edges.update((root, min_root) for root in merged_roots)
                    roots[np.isin(roots, merged_roots)] = min_root
            if len(edges) > 100_000:
                yield pa.record_batch(list(zip(*edges)), schema)
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), schema)

    return (
        tiles.join(payloads, "doc_id")
        .select("tile", "probe", "root", "content")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("probe"))
        .mapInArrow(emit_edges, "doc_id long, root long")
    )


def _find_candidate_components(
    sketches: DataFrame, halves: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components of documents that share a table key and have similar sketches.

    Every true near-duplicate group is contained in one of these components.
    """
    doc_id, root = F.col("doc_id"), F.col("root")
    minhashes = similarity.minhashes
    min_agreement = similarity.min_agreement
    payloads = sketches.select("doc_id", F.col("sketch").alias("content"))

    @F.arrow_udf("boolean")
    def sketches_agree(left: pa.Array, right: pa.Array) -> pa.Array:
        equal = (
            get_bytes_and_offsets(left)[0] == get_bytes_and_offsets(right)[0]
        ).reshape(-1, minhashes)
        return pa.array(equal.sum(axis=1) >= min_agreement)

    def match(members: Sequence[bytes], n_probes: int) -> np.ndarray:
        sketch_matrix = np.frombuffer(b"".join(members), np.uint8).reshape(
            -1, minhashes
        )
        matches = np.zeros((n_probes, len(sketch_matrix)), bool)
        for probe, probe_matches in zip(sketch_matrix, matches):
            equal = sketch_matrix == probe
            similar = np.flatnonzero(
                equal.sum(axis=1, dtype=np.uint16) >= min_agreement
            )
            probe_matches[similar] = (
                equal[similar]
                .reshape(len(similar), -1, similarity.half_keys)
                .all(axis=1)
                .sum(axis=1)
                >= 2
            )
        return matches

    # Table keys collide only if both half keys do, so half keys unique to one document can be dropped.
    id_ranges = halves.groupBy("half").agg(
        F.min(doc_id).alias("root"), F.max(doc_id).alias("last")
    )
    shared_keys = halves.join(
        id_ranges.where(root != F.col("last")).drop("last").checkpoint(), "half"
    ).checkpoint()

    # If two of a document's half keys have the same minimum doc_id, it shares a table key with that document.
    seed_edges = (
        shared_keys.where(doc_id != root)
        .groupBy("doc_id", "root")
        .count()
        .where(F.col("count") >= 2)
        .join(payloads, "doc_id")
        .join(payloads.toDF("root", "root_content"), "root")
        .where(sketches_agree("content", "root_content"))
    )
    roots = connected_components(seed_edges)

    keys_with_roots = (
        shared_keys.drop("root")
        .join(roots, "doc_id", "left")
        .withColumn("root", F.coalesce(root, doc_id))
    )
    multi_root_keys = (
        keys_with_roots.groupBy("half", "root")
        .count()
        .groupBy("half")
        .agg((F.sum("count") - F.max("count")).alias("outsiders"))
        .where(F.col("outsiders") > 0)
        .checkpoint()
    )

    # Bucket by the rarer half of each table key and compare the other half in the tile, shuffling one row per half key
    # instead of one per table. Split by the other half only if the rows outside the largest component exceed a block.
    first_key = F.col("first")
    later_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    table_keys = F.transform(
        later_keys, lambda second_key: F.xxhash64(first_key["half"], second_key["half"])
    )
    fits_in_block = (
        first_key["outsiders"] * _DOCUMENT_OVERHEAD <= similarity.block_weight
    )
    buckets = (
        keys_with_roots.join(multi_root_keys, "half")
        .groupBy("doc_id", "root")
        .agg(F.sort_array(F.collect_set(F.struct("outsiders", "half"))).alias("halves"))
        .select(
            "*",
            F.posexplode(F.slice("halves", 1, F.size("halves") - 1)).alias(
                "place", "first"
            ),
        )
        .withColumn(
            "group",
            F.explode(
                F.when(fits_in_block, F.array(first_key["half"])).otherwise(table_keys)
            ),
        )
        .select("doc_id", "root", "group", F.lit(_DOCUMENT_OVERHEAD).alias("weight"))
    )
    edges = _match_within_tiles(
        _build_cross_component_tiles(buckets, similarity.block_weight), payloads, match
    )
    return connected_components(roots.unionByName(edges))


def _intersection_sizes(sets: list[np.ndarray], n_probes: int) -> np.ndarray:
    """Return the intersection size of each of the first ``n_probes`` sets with every other set."""
    codes, uniques = pd.factorize(np.concatenate(sets))
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingles) for shingles in sets]
    )
    is_shared = (np.bincount(codes) > 1) & (
        np.bincount(codes[set_ids < n_probes], minlength=len(uniques)) > 0
    )
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    set_ids = set_ids[is_shared[codes]]

    overlaps = np.zeros((n_probes, len(sets)), np.int64)
    n_shared = int(is_shared.sum())
    chunk_size = (1 << 22) // len(sets) + 1
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[:n_probes] @ incidence.T).astype(np.int64)
    return overlaps


def _find_lsh_collisions(halves: np.ndarray, n_probes: int) -> np.ndarray:
    """For each of the first ``n_probes`` rows of ``halves``, flag the later rows that share at least two half keys."""
    shared_counts = np.zeros((n_probes, len(halves)), np.uint16)
    for column in np.ascontiguousarray(halves.T):
        shared_counts += column[:n_probes, None] == column
    return np.triu(shared_counts >= 2, 1)


def _are_similar(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return whether each pair of sets indexed by ``left`` and ``right`` meets the Jaccard similarity threshold."""
    if len(left) > _HOT_BUCKET_PAIRS * len(sets):
        overlaps = _intersection_sizes(sets, left.max() + 1)[left, right]
    else:
        overlaps = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    sizes = np.array([len(shingles) for shingles in sets])
    return 100 * overlaps >= min_percent * (sizes[left] + sizes[right] - overlaps)


def _verify_candidates(
    docs: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each component's candidate pairs by exact Jaccard similarity and return edges connecting all matches."""
    doc_id = F.col("doc_id")
    root = F.col("root")
    key_bytes = 4 * similarity.half_keys

    # Payload layout: four bytes per half key, followed by the shingle set.
    def serialize_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            halves = _compute_signatures(sets, similarity)[1].astype(np.uint32)
            packed = [
                keys.tobytes() + shingles.tobytes()
                for keys, shingles in zip(halves, sets)
            ]
            yield batch.select(["doc_id", "group"]).append_column(
                "content", pa.array(packed, pa.binary())
            )

    def match(members: Sequence[bytes], n_probes: int) -> np.ndarray:
        halves = np.frombuffer(
            b"".join(member[:key_bytes] for member in members), np.uint32
        )
        sets = [
            np.frombuffer(member, np.uint64, offset=key_bytes) for member in members
        ]
        matches = _find_lsh_collisions(halves.reshape(len(members), -1), n_probes)
        left, right = np.nonzero(matches)
        matches[left, right] = _are_similar(sets, left, right, similarity.min_percent)
        return matches

    candidates = components.union(components.select(root, root).distinct()).toDF(
        "doc_id", "group"
    )
    if 2 * components.count() <= MAX_BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    sets = (
        docs.join(candidates, "doc_id")
        .mapInArrow(serialize_shingle_sets, "doc_id long, group long, content binary")
        .where(F.length("content") > key_bytes)
        .withColumn("weight", F.length("content") / 8 + _DOCUMENT_OVERHEAD)
        .checkpoint()
    )
    payloads = sets.select("doc_id", "content")
    block_counts = sets.groupBy("group").agg(
        F.ceil(F.sum("weight") / similarity.block_weight).alias("blocks")
    )
    doc_keys = sets.withColumn("keys", F.substring("content", 1, key_bytes)).drop(
        "content"
    )
    members = doc_keys.join(block_counts.checkpoint(), "group").checkpoint()

    # Most candidate components fit in one block. In larger ones, hashing each member to two blocks connects the blocks.
    block_ids = F.array_distinct(
        F.array(
            *(
                F.pmod(F.xxhash64(doc_id, F.lit(salt)), F.col("blocks"))
                for salt in (1, 2)
            )
        )
    )
    tiles = members.withColumn("block", F.explode(block_ids)).select(
        F.xxhash64("group", "block").alias("tile"),
        "doc_id",
        doc_id.alias("root"),
        F.lit(True).alias("probe"),
    )
    edges = _match_within_tiles(tiles, payloads, match)
    multi_block_docs = members.where(F.col("blocks") > 1)
    if multi_block_docs.isEmpty():
        return edges
    roots = connected_components(edges)
    halves = F.array(
        *(
            F.xxhash64(F.substring("keys", offset + 1, 4))
            for offset in range(0, key_bytes, 4)
        )
    )
    multi_block_docs = multi_block_docs.join(roots, "doc_id", "left").withColumns(
        {"root": F.coalesce(root, doc_id), "halves": halves}
    )
    return roots.unionByName(
        _match_within_tiles(
            _build_candidate_tiles(multi_block_docs, similarity.block_weight),
            payloads,
            match,
        )
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are connected if their shingle sets meet
    the similarity threshold. The component id is the minimum ``doc_id`` in the component, which is the document kept.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts have no shingles and never
    match. Rows with the same id count as one document with the edges of all their texts, and each row is returned. Rows
    with a null id never match and are kept with a null component id. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    doc_id, root = F.col("doc_id"), F.col("root")
    docs = docs.select(doc_id.cast("long"), F.col("text").cast("string"))
    prepare_checkpoint_dir(docs.sparkSession)
    sketches = _compute_sketches(docs, similarity).checkpoint()
    valid_sketches = sketches.where(doc_id.isNotNull() & (F.col("n_shingles") > 0))

    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min(doc_id).alias("root"), F.count("*").alias("copies")
    )
    exact_duplicates = (
        valid_sketches.select("doc_id", "digest")
        .join(digest_groups.where(F.col("copies") > 1).checkpoint(), "digest")
        .where(doc_id != root)
        .checkpoint()
    )
    halves = valid_sketches.join(
        exact_duplicates, ["doc_id", "digest"], "left_anti"
    ).select(doc_id, F.explode("halves").alias("half"))

    edges = _verify_candidates(
        docs, _find_candidate_components(valid_sketches, halves, similarity), similarity
    )
    roots = connected_components(
        edges.unionByName(exact_duplicates.select("doc_id", "root"))
    )
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(root, doc_id).alias("component_id"),
        root.isNull().alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% word bigram Jaccard similarity, marking the lowest id in each group as kept."""
    return group_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        SimilarityConfig(shingle_words=2),
    )
