"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the n-gram with the minimum hash is selected as a fingerprint. Selection depends only on the
window, so a window shared by a document and a benchmark item produces the same fingerprint in both. The two sides are
joined on fingerprint, and each hit is extended word by word in both directions to check that it covers a full window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import (
    NON_ALPHANUMERIC,
    ngram_hashes,
    concat_ranges,
    slice_batches,
    split_words,
)
from tickloom.sources.storage import prepare_checkpoint_dir

_FINGERPRINTS_SCHEMA = "array<struct<fingerprint long, window long, start long, end long, before array<long>, after array<long>>>"

# Size of the bitmap that filters out most document fingerprints before the join: 8 MB, regardless of benchmark size.
_PREFILTER_BITS = 1 << 26


def winnow(
    ngrams: np.ndarray, is_window_start: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the positions of the minimum n-gram hash in each window marked by ``is_window_start``.

    A window covers ``ngrams_per_window`` consecutive hashes. Ties go to the leftmost position.
    """
    n_windows = len(ngrams) - ngrams_per_window + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64)
    sort_keys = ngrams << np.uint64(32) | np.arange(len(ngrams), dtype=np.uint64)
    min_keys = sort_keys[:n_windows]
    for offset in range(1, ngrams_per_window):
        min_keys = np.minimum(min_keys, sort_keys[offset : offset + n_windows])
    positions = (min_keys[is_window_start[:n_windows]] & np.uint64(0xFFFFFFFF)).view(
        np.int64
    )
    return positions[np.diff(positions, prepend=-1) > 0]


def _compute_fingerprints(
    texts: pa.Array,
    window_sizes: Iterable[int],
    max_window: int,
    prefilter: np.ndarray | None,
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's word count and fingerprints, with the context word hashes needed to verify a full window.

    For documents, pass a ``prefilter`` bitmap; they are fingerprinted at every size in ``window_sizes``. For benchmark
    items, pass ``None``; each is fingerprinted at one size, the smaller of ``max_window`` and its word count.
    """
    words = split_words(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners
    counts = words.counts
    remaining = np.repeat(words.offsets[1:], counts) - np.arange(len(hashes))

    def gather_context(
        first_positions: np.ndarray, lengths: np.ndarray, direction: int
    ) -> pa.Array:
        values = hashes[
            direction * concat_ranges(direction * first_positions, lengths)
        ].view(np.int64)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), values
        )

    fingerprints, row_indices = [], []
    for window in window_sizes:
        context_size = window // 3
        ngram_size = window - context_size
        ngrams = ngram_hashes(hashes, ngram_size) + np.uint64(window)
        if prefilter is None:
            selected = winnow(
                ngrams,
                (remaining >= window)
                & (np.minimum(counts, max_window) == window)[text_indices],
                context_size + 1,
            )
        else:
            selected = winnow(ngrams, remaining >= window, context_size + 1)
            bit_indices = ngrams[selected].view(np.int64) & (_PREFILTER_BITS - 1)
            selected = selected[
                (prefilter[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        starts = selected - words.offsets[text_indices[selected]]
        columns = {
            "fingerprint": ngrams[selected].view(np.int64),
            "window": np.full(len(selected), window),
            "start": starts,
            "end": starts + ngram_size,
            "before": gather_context(
                selected - 1, np.minimum(starts, context_size), -1
            ),
            "after": gather_context(
                selected + ngram_size,
                np.minimum(remaining[selected] - ngram_size, context_size),
                1,
            ),
        }
        fingerprints.append(pa.record_batch(columns).to_struct_array())
        row_indices.append(text_indices[selected])

    row_indices = np.concatenate(row_indices)
    offsets = np.append(
        0, np.cumsum(np.bincount(row_indices, minlength=len(texts)))
    ).astype(np.int32)
    return counts, pa.ListArray.from_arrays(
        offsets,
        pa.concat_arrays(fingerprints).take(np.argsort(row_indices, kind="stable")),
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find all spans where a document shares ``window_words`` consecutive words with a benchmark item.

    Items shorter than ``window_words`` must match in full. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. For each row of ``docs``, the result has ``doc_id``, ``text_hash`` (the ``xxhash64`` of the
    text), ``n_words``, ``n_hit`` (the number of words in any matching window), ``spans`` (those words as merged ranges,
    zero-based, end exclusive) and the sorted ``item_ids``.

    Null and blank texts have no words and match nothing. Documents with null or duplicate IDs each get their own
    result. Items with the same ID count as one; items with a null ID contribute matches but are omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark produces no matches, and an empty corpus returns no
    rows. Long texts are not truncated.
    """
    spark = docs.sparkSession
    prepare_checkpoint_dir(spark)

    def fingerprint_items(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, fingerprints = _compute_fingerprints(
                batch["text"], range(1, window_words + 1), window_words, None
            )
            yield pa.record_batch({"item_id": batch["item_id"], "prints": fingerprints})

    item_fingerprints = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .mapInArrow(
            fingerprint_items,
            f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, prints {_FINGERPRINTS_SCHEMA}",
        )
        .select("item_id", F.inline("prints"))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("start", "end")
        .distinct()
        .checkpoint()
    )
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ] or [window_words]
    bit_index = F.col("fingerprint").bitwiseAND(_PREFILTER_BITS - 1)
    bitmap_cells = (
        item_fingerprints.groupBy(F.shiftright(bit_index, 6).alias("cell"))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
                )
            ).alias("bits")
        )
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    prefilter = spark.sparkContext.broadcast(bitmap)

    def fingerprint_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts, fingerprints = _compute_fingerprints(
                batch["text"], window_sizes, window_words, prefilter.value
            )
            yield batch.drop_columns("text").append_column(
                "n_words", pa.array(counts)
            ).append_column("prints", fingerprints)

    doc_fingerprints = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(
            fingerprint_documents,
            f"doc_id long, text_hash long, n_words long, prints {_FINGERPRINTS_SCHEMA}",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    start, end = F.col("start"), F.col("end")
    hits = (
        doc_fingerprints.select("row", F.inline("prints"))
        .join(item_fingerprints, ["fingerprint", "window"])
        .withColumn("start", start - _common_prefix_length("before", "item_before"))
        .withColumn("end", end + _common_prefix_length("after", "item_after"))
        .filter(end - start >= F.col("window"))
        .groupBy("row")
        .agg(
            F.collect_set(F.sequence(start, end - 1)).alias("runs"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumn("words", F.sort_array(F.array_distinct(F.flatten("runs"))))
        .withColumn("next_words", F.transform("words", lambda position: position + 1))
        .select(
            "row",
            F.size("words").cast("long").alias("n_hit"),
            F.arrays_zip(
                F.array_except("words", "next_words").alias("start"),
                F.array_except("next_words", "words").alias("end"),
            ).alias("spans"),
            F.sort_array("item_ids").alias("item_ids"),
        )
    )
    return doc_fingerprints.join(hits, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and compute a SHA-256 digest of the matched IDs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_id_strings = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_id_strings, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
