"""Token counting backed by a persistent cache, so each distinct text is tokenized only once across jobs.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by ``tokenizer_digest``. A job joins
its document digests to the cache, tokenizes the deduplicated cache misses, and appends their counts. Entries are shared
across duplicates within a corpus, later snapshots and other corpora. A changed tokenizer uses a separate partition.
"""

import hashlib
import logging
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.joins import join_lookup
from tickloom.llm.tokens import Capacity, make_text_encoder
from tickloom.llm.words import slice_batches
from tickloom.sources.storage import (
    list_paths,
    prepare_checkpoint_dir,
    create_scratch_dir,
)

log = logging.getLogger(__name__)

CACHE_SCHEMA = "content_digest binary, n_tokens long"

# Broadcast up to this many cache misses, so that only the uncached texts are shuffled.
MAX_BROADCAST_MISSES = 100_000

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"

_PROBE_TEXT = " \tTwo  words,\r\n\n\x0b3 \x0c lines. \n"


class TokenCounter:
    """Token counter that loads ``.model`` files with sentencepiece and any other file as tokenizers JSON.

    Attributes:
        ignores_spacing: whether token ids are unaffected by the type and amount of whitespace between and around words.
        digest: a version hash covering the tokenizer file, the library version and the text normalisation mode.
    """

    def __init__(self, path: str) -> None:
        self._file = Path(path).read_bytes()
        probes = [_PROBE_TEXT, re.sub(_IRREGULAR_WHITESPACE, " ", _PROBE_TEXT).strip()]
        if path.endswith(".model"):
            self._tokenizer = None
            library = sentencepiece
            added_tokens = []
            raw_ids, normalised_ids = sentencepiece.SentencePieceProcessor(
                model_proto=self._file
            ).encode(probes)
        else:
            self._tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
            library = tokenizers
            self._tokenizer.no_truncation()
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            raw_ids, normalised_ids = (
                self._tokenizer.encode(probe, add_special_tokens=False).ids
                for probe in probes
            )
        splits_words = len(normalised_ids) >= len(
            _PROBE_TEXT.split()
        ) and not re.search(r"\s", "".join(added_tokens))
        self.ignores_spacing = splits_words and raw_ids == normalised_ids
        version = f"{library.__name__} {library.__version__} {self.ignores_spacing}\n"
        self.digest = hashlib.sha256(version.encode() + self._file).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if the tokenizer ignores it. Nulls become empty strings."""
        text = F.coalesce(text, F.lit(""))
        return (
            F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
            if self.ignores_spacing
            else text
        )

    def counted(self, texts_df: DataFrame) -> DataFrame:
        """Tokenize rows of ``content_digest`` and ``text`` and return their token counts as cache entries."""
        spark = texts_df.sparkSession
        if self._tokenizer is None:
            broadcast_model = spark.sparkContext.broadcast(self._file)

            def count_partition_tokens(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                processor = sentencepiece.SentencePieceProcessor(
                    model_proto=broadcast_model.value
                )
                for batch in slice_batches(batches):
                    counts = [
                        len(processor.encode(text))
                        for text in batch["text"].to_pylist()
                    ]
                    yield batch.drop_columns("text").append_column(
                        "n_tokens", pa.array(counts, pa.int64())
                    )

        else:
            encode = make_text_encoder(spark, self._tokenizer, end_id=0)

            def count_partition_tokens(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in encode(batches):
                    counts = pc.binary_length(batch["ids"]).to_numpy() // 4 - 1
                    yield batch.drop_columns("ids").append_column(
                        "n_tokens", pa.array(counts, pa.int64())
                    )

        return texts_df.mapInArrow(count_partition_tokens, CACHE_SCHEMA)


def count_tokens(docs_df: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and a cache-hit flag, ``cached``, for each document.

    Texts are not truncated and no special tokens are added; special tokens that appear literally in a text are encoded
    as the tokenizer file specifies. Counts for cache misses are appended to ``cache_dir`` before returning. Entries are
    immutable, so failed jobs and duplicate appends from concurrent jobs are safe.

    Null text is treated as empty, with zero bytes and tokens. Rows with null or duplicate ids are all counted. Other
    columns are ignored, and empty input produces no rows.
    """
    spark = docs_df.sparkSession
    counter = TokenCounter(tokenizer_path)
    text = F.col("text")
    cache_path = f"{cache_dir}/tokenizer_digest={counter.digest}"
    prepare_checkpoint_dir(spark)
    normalised_df = (
        docs_df.select("doc_id", text.cast("string"))
        .withColumns(
            {
                "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)),
                "text": counter.normalised(text),
            }
        )
        .withColumn("content_digest", F.unhex(F.sha2(text, 256)))
    )
    digests_df = normalised_df.drop("text").checkpoint()

    def read_cache() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(*list_paths(spark, cache_path))

    lookup_df = (
        digests_df.select("content_digest")
        .distinct()
        .join(read_cache(), "content_digest", "left")
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .checkpoint()
    )
    counts_df = lookup_df.dropna().withColumn("cached", F.lit(True))
    misses_df = lookup_df.filter(F.col("n_tokens").isNull()).select("content_digest")
    n_misses = misses_df.count()
    log.info("%d distinct texts are not in the cache", n_misses)
    if n_misses:
        # Deduplication runs both before and after the shuffle, so heavily duplicated texts do not cause skew.
        texts_df = normalised_df.select("content_digest", "text")
        if n_misses <= MAX_BROADCAST_MISSES:
            texts_df = texts_df.join(
                F.broadcast(misses_df), "content_digest", "left_semi"
            ).dropDuplicates(["content_digest"])
        else:
            texts_df = texts_df.dropDuplicates(["content_digest"]).join(
                misses_df, "content_digest", "left_semi"
            )
        new_entries_df = counter.counted(texts_df).checkpoint()
        new_entries_df.hint("rebalance").write.mode("append").parquet(cache_path)
        counts_df = counts_df.union(new_entries_df.withColumn("cached", F.lit(False)))
    return join_lookup(digests_df, counts_df, "content_digest").select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens", "cached"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the training sequence length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts_df = count_tokens(
        docs_df, tokenizer_path, cache_dir or create_scratch_dir(spark, "token-counts")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > Capacity.tokens).alias("over_limit"),
    )
