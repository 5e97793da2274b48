"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity over a block-max inverted index.

A term is a word or a word prefix, which lets inflected forms match each other. Every term of every labelled example is
indexed, and every term of a text contributes to its vector norm. A term's weight is ``(1 + ln tf) * idf``, with
document frequencies computed over the whole corpus.

Toxicity usually comes from a few words, while plain TF-IDF mostly finds neighbours on the same topic. By default, each
term's weight is therefore also multiplied by its relevance frequency (Lan et al., 2009), which is 1 unless the labels
associate the term with toxicity, in which case it grows with the log-odds.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.vectors import to_padded_matrix, to_lists
from tickloom.llm.words import (
    NON_ALPHANUMERIC,
    mix64,
    concat_ranges,
    slice_batches,
    split_words,
)
from tickloom.sources.storage import create_scratch_dir

STEM_BYTES = (5, 7)

# Added to every cosine distance, so that an identical example does not get infinite weight.
MIN_DISTANCE = 0.02

# Maximum number of text-example inner products that a task holds in memory at once.
_MAX_CELLS_PER_BATCH = 1 << 18

_TERMS_PER_CHUNK = 1 << 14

_SEARCH_RESULT_SCHEMA = (
    "doc_id long, text_hash long, squared_length double, unindexed array<struct<term long, count int>>, "
    "nearest array<struct<doc_id long, similarity double, toxic int>>"
)


class TermCounts(NamedTuple):
    """Sparse term frequencies for a batch of texts, sorted by text index (``owners``). ``codes`` index ``hashes``."""

    hashes: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        words = split_words(texts, NON_ALPHANUMERIC)
        hashes = [words.hashes()]
        text_idx = [words.owners]
        for stem_length in STEM_BYTES:
            word_idx = np.flatnonzero(words.lengths >= stem_length)
            hashes.append(
                mix64(
                    words.loads[words.starts[word_idx]]
                    & np.uint64((1 << 8 * stem_length) - 1)
                )
            )
            text_idx.append(text_idx[0][word_idx])
        codes, unique_hashes = pd.factorize(np.concatenate(hashes).view(np.int64))
        packed_keys, counts = np.unique(
            np.concatenate(text_idx) << 32 | codes, return_counts=True
        )
        return cls(
            unique_hashes,
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts.astype(np.int32),
        )


class ExampleIndex(NamedTuple):
    """A block-max inverted index over the examples' unit vectors.

    Most terms have a short posting list, stored in ``examples`` and ``weights`` at offset ``starts[term]``, which is
    cheaper to scan in full than to bound. A term with a long posting list has a row in each of the ``blocks`` and in
    ``block_max``, which holds its maximum weight per block. ``long_rows`` maps each term to that row, or to -1.

    Every worker holds a copy of the index, and blocks are sparse even for long posting lists. Each block is therefore
    stored as the flat indices and weights of its non-zero cells, and is made dense only while it is being scored.
    """

    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    long_rows: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    block_max: np.ndarray
    block_size: int

    @classmethod
    def build(
        cls,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        shape: tuple[int, int],
        block_size: int = 128,
    ) -> "ExampleIndex":
        """Build the index from a sparse COO matrix of the given ``shape``. Entries must be sorted by ``examples``."""
        n_examples, n_terms = shape
        offsets = np.searchsorted(
            examples, np.arange(0, max(n_examples, 1) + block_size, block_size)
        )
        blocks = (
            (examples[a:b] % block_size, terms[a:b], weights[a:b])
            for a, b in pairwise(offsets)
        )
        return cls.of_blocks(
            blocks, np.bincount(terms, minlength=n_terms), n_examples, block_size
        )

    @classmethod
    def of_blocks(
        cls,
        entries: Iterable[tuple[np.ndarray, ...]],
        posting_counts: np.ndarray,
        n_examples: int,
        block_size: int,
    ) -> "ExampleIndex":
        """Build the index one block at a time from ``entries`` of (positions within the block, terms, weights).

        ``posting_counts`` is the number of examples containing each term. A posting list is long if it covers more than
        1 in 32 examples.
        """
        is_long = 32 * posting_counts > max(n_examples, 2 * block_size)
        long_rows = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        starts = np.append(0, np.cumsum(posting_counts * ~is_long))
        short_examples = np.empty(starts[-1], np.min_scalar_type(n_examples))
        short_weights = np.empty(starts[-1])
        write_offsets = starts[:-1].copy()
        blocks = []
        block_max = []
        for block_idx, (positions, terms, weights) in enumerate(entries):
            long_idx = np.flatnonzero(is_long[terms])
            blocks.append(
                (
                    (
                        long_rows[terms[long_idx]] * block_size + positions[long_idx]
                    ).astype(np.int32),
                    weights[long_idx],
                )
            )
            block_max.append(np.zeros(is_long.sum()))
            np.maximum.at(block_max[-1], long_rows[terms[long_idx]], weights[long_idx])

            short_idx = np.flatnonzero(~is_long[terms])
            short_idx = short_idx[np.argsort(terms[short_idx], kind="stable")]
            postings = (
                write_offsets[terms[short_idx]]
                + np.arange(len(short_idx))
                - np.searchsorted(terms[short_idx], terms[short_idx])
            )
            short_examples[postings], short_weights[postings] = (
                block_idx * block_size + positions[short_idx],
                weights[short_idx],
            )
            np.add.at(write_offsets, terms[short_idx], 1)
        return cls(
            starts,
            short_examples,
            short_weights,
            long_rows,
            blocks,
            np.array(block_max).T,
            block_size,
        )

    def nearest(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_queries: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` examples by positive inner product for each row of a sparse query matrix.

        Returns query rows, example indices and inner products, best first, with ties broken by lower example index.
        Short posting lists give a partial product, and the block maxima give an upper bound on the remainder. Each
        query scores the block with the highest bound first, then only blocks whose bound reaches its top-k threshold.
        """
        (n_long, n_blocks), block_size = self.block_max.shape, self.block_size
        width = n_blocks * block_size
        posting_counts = self.starts[terms + 1] - self.starts[terms]
        postings = concat_ranges(self.starts[terms], posting_counts)
        flat_idx = np.repeat(queries * width, posting_counts) + self.examples[postings]
        scores = np.bincount(
            flat_idx,
            self.weights[postings] * np.repeat(weights, posting_counts),
            n_queries * width,
        )
        scores = scores.astype(float, copy=False).reshape(n_queries, width)
        block_scores = scores.reshape(n_queries, n_blocks, block_size)

        long_rows = self.long_rows[terms]
        long_weights = np.zeros((n_queries, n_long))
        long_weights[queries[long_rows >= 0], long_rows[long_rows >= 0]] = weights[
            long_rows >= 0
        ]
        bounds = block_scores.max(axis=2) + long_weights @ self.block_max
        dense_block = np.zeros((n_long, block_size))

        def score_and_get_threshold(block_mask: np.ndarray) -> np.ndarray:
            for block_idx in np.flatnonzero(block_mask.any(axis=0)):
                dense_block.put(*self.blocks[block_idx])
                block_scores[block_mask[:, block_idx], block_idx] += (
                    long_weights[block_mask[:, block_idx]] @ dense_block
                )
                dense_block.put(self.blocks[block_idx][0], 0)
            kth = max(width - k, 0)
            return np.maximum(np.partition(scores, kth, axis=1)[:, [kth]] - 1e-9, 0)

        is_best_block = np.arange(n_blocks) == bounds.argmax(axis=1, keepdims=True)
        threshold = score_and_get_threshold(
            ~is_best_block & (bounds > score_and_get_threshold(is_best_block))
        )
        rows, example_idx = np.nonzero(scores > threshold)
        order = np.lexsort((example_idx, -scores[rows, example_idx].round(9), rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return rows[order], example_idx[order], scores[rows[order], example_idx[order]]


class Examples(NamedTuple):
    """Labelled examples sorted by ``ids``, in a compact form for broadcasting.

    ``terms`` (indices into ``vocabulary``) and ``counts`` are flattened, with ``sizes[i]`` entries for example ``i``.
    """

    ids: np.ndarray
    toxic: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pd.Index

    @classmethod
    def collect(cls, examples: DataFrame) -> "Examples":
        def extract_terms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                hashes, text_idx, codes, counts = TermCounts.of(batch["text"])
                terms = _build_struct_lists(
                    len(batch), text_idx, term=hashes[codes], count=counts
                )
                yield batch.drop_columns("text").append_column("terms", terms)

        schema = "doc_id long, toxic int, terms array<struct<term long, count int>>"
        ids, toxic, term_lists = (
            examples.orderBy("doc_id")
            .mapInArrow(extract_terms, schema)
            .toArrow()
            .columns
        )
        hashes, counts = pc.list_flatten(term_lists).flatten()
        vocabulary, counts = pc.unique(hashes), counts.to_numpy()
        terms, counts = pc.index_in(hashes, vocabulary), counts.astype(
            np.min_scalar_type(counts.max(initial=0))
        )
        columns = (
            column.to_numpy()
            for column in (ids, toxic, pc.list_value_length(term_lists), terms)
        )
        return cls(*columns, counts, pd.Index(vocabulary.to_numpy()))

    def relevance(self) -> np.ndarray:
        """Compute each term's relevance frequency, counting only toxic examples in excess of what chance explains.

        Without this correction, ordinary words in toxic examples would be upweighted and match every long text.
        """
        labels = self.toxic.repeat(self.sizes)
        n_terms = len(self.vocabulary)
        n_clean, n_toxic = (
            np.bincount(self.terms[labels == label], minlength=n_terms)
            for label in (0, 1)
        )
        p_toxic = self.toxic.sum() / max(len(self.toxic), 1)
        chance_bound = (
            1
            + p_toxic * (n_toxic + n_clean)
            + 3 * np.sqrt(p_toxic * (1 - p_toxic) * (n_toxic + n_clean))
        )
        return np.log2(
            2 + np.maximum(n_toxic - chance_bound, 0) / np.maximum(n_clean, 1)
        )

    def indexed(self, term_weights: np.ndarray, block_size: int = 128) -> ExampleIndex:
        """Build an index of the examples' unit vectors, computing weights one block at a time."""
        offsets = np.append(0, np.cumsum(self.sizes))
        posting_counts = np.zeros(len(self.vocabulary), np.int64)
        np.add.at(posting_counts, self.terms, 1)

        def build_block(start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sizes = self.sizes[start : start + block_size]
            positions = np.arange(len(sizes)).repeat(sizes)
            span = slice(offsets[start], offsets[start + len(sizes)])
            weights = (1 + np.log(self.counts[span], dtype=float)) * term_weights[
                self.terms[span]
            ]
            return (
                positions,
                self.terms[span],
                weights / np.sqrt(np.bincount(positions, weights**2))[positions],
            )

        block_starts = range(0, max(len(self.ids), 1), block_size)
        return ExampleIndex.of_blocks(
            map(build_block, block_starts), posting_counts, len(self.ids), block_size
        )


def _document_frequencies(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Count the documents containing each ``vocabulary`` term. Per-partition counts are summed in chunks of terms."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_chunks = len(vocabulary) // _TERMS_PER_CHUNK + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((n_chunks, _TERMS_PER_CHUNK), np.int64)
        for batch in slice_batches(batches):
            hashes, _, codes, _ = TermCounts.of(batch["text"])
            terms = broadcast_vocab.value.get_indexer(hashes)
            doc_freqs.ravel()[terms[terms >= 0]] += np.bincount(codes)[terms >= 0]
        yield pa.record_batch(
            {"piece": np.arange(n_chunks), "holders": to_lists(doc_freqs)}
        )

    def sum_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = sum(
            to_padded_matrix(batch["holders"], _TERMS_PER_CHUNK).sum(
                axis=0, keepdims=True
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"piece": [key[0].as_py()], "holders": to_lists(doc_freqs)}
        )

    schema = "piece long, holders array<long>"
    totals = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("piece")
        .applyInArrow(sum_counts, schema)
        .toArrow()
    )
    broadcast_vocab.destroy()
    return to_padded_matrix(
        totals.sort_by("piece")["holders"], _TERMS_PER_CHUNK
    ).ravel()[: len(vocabulary)]


def _build_struct_lists(
    n_rows: int, row_idx: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Group the flat ``fields`` arrays into one list of structs per row. Entries must be sorted by ``row_idx``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32), structs
    )


def _find_nearest_examples(
    docs: DataFrame, examples: Examples, term_weights: np.ndarray, k: int
) -> DataFrame:
    """Find the ``k`` nearest examples for each text. Similarities are not yet divided by the text's vector norm.

    The ``unindexed`` terms appear in no example, so they contribute only to that norm.
    """
    # Workers reuse broadcast values across tasks, so the list caches the index once a worker has built it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tuple(examples), term_weights, [])
    )
    ids = examples.ids
    toxic = examples.toxic
    batch_size = _MAX_CELLS_PER_BATCH // max(len(examples.ids), 256) + 1

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_fields, term_weights, cached_index = broadcast_state.value
        if not cached_index:
            cached_index.extend(Examples(*example_fields).indexed(term_weights))
        vocabulary = Examples(*example_fields).vocabulary
        index = ExampleIndex(*cached_index)
        for batch in (
            chunk[i : i + batch_size]
            for chunk in slice_batches(batches)
            for i in range(0, len(chunk), batch_size)
        ):
            hashes, text_idx, codes, counts = TermCounts.of(batch["text"])
            terms = vocabulary.get_indexer(hashes)[codes]
            in_vocab = np.flatnonzero(terms >= 0)
            weights = (1 + np.log(counts[in_vocab])) * term_weights[terms[in_vocab]]
            rows, example_idx, scores = index.nearest(
                text_idx[in_vocab], terms[in_vocab], weights, len(batch), k
            )
            squared_norms = np.bincount(
                text_idx[in_vocab], weights**2, len(batch)
            ).astype(float)
            oov = np.flatnonzero(terms < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "squared_length": squared_norms,
                    "unindexed": _build_struct_lists(
                        len(batch),
                        text_idx[oov],
                        term=hashes[codes[oov]],
                        count=counts[oov],
                    ),
                    "nearest": _build_struct_lists(
                        len(batch),
                        rows,
                        doc_id=ids[example_idx],
                        similarity=scores,
                        toxic=toxic[example_idx],
                    ),
                }
            )

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        search_partition, _SEARCH_RESULT_SCHEMA
    )


def _weighted_vote_log_odds(evidence: Column) -> Column:
    """Return the log-odds of the neighbours' vote, weighted by inverse squared distance. No evidence counts as clean."""
    weights = F.transform(
        evidence, lambda example: F.pow(1 - example["similarity"] + MIN_DISTANCE, -2)
    )
    toxic_weights = F.zip_with(
        weights, evidence, lambda weight, example: weight * example["toxic"]
    )
    toxic_sum, total = (
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        for values in (toxic_weights, weights)
    )
    p_toxic = 0.01 + 0.98 * F.coalesce(F.try_divide(toxic_sum, total), F.lit(0.0))
    return -F.log(1 / p_toxic - 1)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map votes to calibrated log-odds.

    The fit is regularized towards the identity, so a small sample barely changes the votes.
    """
    n_toxic = counts[labels == 1].sum()
    n_clean = counts[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(features.T * counts @ features / 4 + np.eye(2))
    coefs = prior.copy()
    for _ in range(1000):
        errors = (1 + np.tanh(features @ coefs / 2)) / 2 - targets
        coefs -= inv_hessian_bound @ (features.T @ (counts * errors) + coefs - prior)
    return max(float(coefs[0]), 0.0), float(coefs[1])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 4096,
    relevance: bool = True,
) -> DataFrame:
    """Score each row of ``docs`` by a weighted vote of its ``k`` nearest examples, labelled by ``labels.toxic``.

    Returns ``doc_id``, ``text_hash`` (the ``xxhash64`` of the text), ``score`` (a probability, calibrated on the
    examples' leave-one-out votes) and ``evidence``: the voting examples with their cosine ``similarity`` and label,
    nearest first, with ties broken by lower id. If ``relevance`` is false, the weights are plain TF-IDF.

    At most ``max_examples`` labels are used, sampled by hash, and only those examples are collected or broadcast. Texts
    are not truncated, so task memory grows with the longest text.

    A text that shares no term with any example, such as a null or empty one, has no evidence and is voted clean. Labels
    that are null, have a null id or match no document are ignored. An id with multiple labels is toxic if any of them
    is, and its ``max(text)`` is used as the example. With no examples, all scores are 0.01. Rows with null or duplicate
    ids are each scored. Other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(docs.sparkSession, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    valid_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .join(docs, "doc_id", "left_semi")
        .checkpoint()
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sample = F.broadcast(
        valid_labels.where(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
        .checkpoint()
    )
    examples = Examples.collect(
        docs.join(sample, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    pa.default_memory_pool().release_unused()
    n_docs = docs.count()
    term_weights = 1 + np.log(
        (1 + n_docs) / (1 + _document_frequencies(docs, examples.vocabulary))
    )
    if relevance:
        term_weights *= examples.relevance()

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    # Fetch one extra neighbour, because leave-one-out calibration excludes each example from its own vote.
    neighbours = _find_nearest_examples(docs, examples, term_weights, k + 1)
    neighbours = materialize(
        neighbours.withColumn("row", F.monotonically_increasing_id()), "found"
    )

    # There are too many out-of-vocabulary (OOV) terms to broadcast. Materialize their frequencies before the join,
    # because Spark splits a skewed join key across tasks only if both sides come directly from a shuffle.
    oov_terms = neighbours.select("row", F.inline("unindexed"))
    doc_freqs = materialize(
        oov_terms.groupBy("term").agg(F.count("*").alias("holders")), "frequencies"
    )
    weight = (1 + F.log("count")) * (1 + F.log((1 + n_docs) / (1 + F.col("holders"))))
    oov_with_freqs = oov_terms.join(doc_freqs.hint("merge"), "term")
    oov_squared_norms = materialize(
        oov_with_freqs.groupBy("row").agg(F.sum(weight**2).alias("rest")), "rests"
    )
    norm = F.sqrt(F.col("squared_length") + F.coalesce("rest", F.lit(0.0)))
    cosine_neighbours = F.transform(
        "nearest", lambda x: x.withField("similarity", x["similarity"] / norm)
    )

    def with_evidence(df: DataFrame, candidates: Column) -> DataFrame:
        return df.join(oov_squared_norms, "row", "left").withColumn(
            "evidence", F.slice(candidates, 1, k)
        )

    other_neighbours = F.filter(
        cosine_neighbours, lambda example: example["doc_id"] != F.col("doc_id")
    )
    vote_groups = with_evidence(
        neighbours.join(sample, "doc_id"), other_neighbours
    ).groupBy(F.round(_weighted_vote_log_odds(F.col("evidence")), 2), "toxic")
    slope, intercept = _fit_platt_scaling(
        *np.array(sorted(vote_groups.count().collect()), float).reshape(-1, 3).T
    )
    score = 1 / (
        1 + F.exp(-(slope * _weighted_vote_log_odds(F.col("evidence")) + intercept))
    )
    return with_evidence(neighbours, cosine_neighbours).select(
        "doc_id", "text_hash", score.alias("score"), "evidence"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of 20% of them for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )
