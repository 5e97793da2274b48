"""Pipeline that cleans raw documents and packs them into training sequences.

Filters out toxic documents, near-duplicates and benchmark-contaminated documents, in that order, then redacts
credentials and packs the remaining documents. Each stage writes its output as Parquet, which the next stage reads.

Every stage handles null, empty and very long texts, null and duplicate ids, and empty tables. All stages except the
last preserve the input columns, regardless of their names, and pass unaffected rows through unchanged.
"""

import argparse
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.__main__ import SESSION_OPTIONS
from tickloom.llm.credentials import redact_credentials
from tickloom.llm.decontamination import find_benchmark_overlap
from tickloom.llm.near_duplicates import group_near_duplicates
from tickloom.llm.tokens import tokenize_and_split, pack_pieces
from tickloom.llm.toxicity import score_toxicity
from tickloom.operators.timelines import MAX_BROADCAST_ROWS
from tickloom.sources.storage import create_scratch_dir


@contextmanager
def _with_small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, restoring the session's setting on exit.

    The operators process no more than that at a time, so Spark's default batch size would only waste off-heap memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "4m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on id and text hash, so that a clean row with the same id is kept.

    The rejected keys are counted and, if few enough, broadcast to avoid shuffling the text.
    """
    rejected = rejected.select("doc_id", "text_hash").distinct().checkpoint()
    if rejected.count() <= MAX_BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    same_text = F.xxhash64(F.col("docs.text").cast("string")) == F.col(
        "rejected.text_hash"
    )
    return docs.alias("docs").join(
        rejected.alias("rejected"), same_id & same_text, "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the documents in ``labels``."""
    with _with_small_arrow_batches(spark):
        scores = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
        return _drop_rejected(docs, scores.filter(F.col("score") >= 0.5))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group.

    Rows with the same id and text are reduced to one. Rows with a null id are always kept.
    """
    with _with_small_arrow_batches(spark):
        duplicate_ids = (
            group_near_duplicates(docs)
            .filter(F.col("doc_id").isNotNull())
            .groupBy("doc_id", "kept")
            .count()
            .filter(~F.col("kept") | (F.col("count") > 1))
            .checkpoint()
        )
    repeated_kept_ids = duplicate_ids.filter(F.col("kept"))
    if duplicate_ids.count() <= MAX_BROADCAST_ROWS:
        duplicate_ids = F.broadcast(duplicate_ids)
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti")
    if not repeated_kept_ids.isEmpty():
        dedup_window = Window.partitionBy("row.doc_id", "row.text").orderBy(
            F.to_json("row")
        )
        deduplicated = deduplicated.unionByName(
            docs.join(repeated_kept_ids, "doc_id", "left_semi")
            .select(F.struct("*").alias("row"))
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter(F.col("copy") == 1)
            .select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full."""
    with _with_small_arrow_batches(spark):
        overlap = find_benchmark_overlap(
            docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
        )
        return _drop_rejected(docs, overlap.filter(F.col("n_hit") > 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute ``n_chars`` for texts containing it. No rows are dropped."""
    marker = "[REDACTED]"
    redacted = redact_credentials(docs, marker)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.when(F.col("text").contains(marker), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences: one row per piece, with its token ids and position."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    with _with_small_arrow_batches(spark):
        packed = pack_pieces(
            tokenize_and_split(docs, tokenizer_path, end_id=0), docs
        ).checkpoint()
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new table to ``output_dir`` (default: a scratch directory)."""
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage_kwargs = (
            {"tokenizer_dir": tokenizer_dir} if stage is pack_sequences else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean the documents and pack them into training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder, which gets one table per stage"
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="folder of the tokenizer files, in place of $TOKENIZER_DIR",
    )
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    run(session, args.data_dir, args.output, args.tokenizer_dir)
