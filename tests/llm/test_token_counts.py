"""Tests for cached token counts against each tokenizer library run directly on the raw text."""

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
    tokenizer_path,
)
from tickloom.llm import token_counts
from tickloom.llm.joins import join_lookup
from tickloom.llm.token_counts import (
    CACHE_SCHEMA,
    TokenCounter,
    count_tokens,
    document_token_counts,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def make_reference_counter(path: str) -> Callable[[str | None], tuple[int, int]]:
    """Return a function that computes a text's byte count and token count."""
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: (
            len((text or "").encode()),
            len(processor.encode(text or "")),
        )
    tokenizer = Tokenizer.from_file(path)
    return lambda text: (
        len((text or "").encode()),
        len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


def test_counts_sample_documents_without_truncation(spark, data_root):
    reference_count = make_reference_counter(tokenizer_path(WORDS))
    data_dir = data_root / "sf0.01"
    counts = [
        (doc_id, *reference_count(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = sorted((*row, row[-1] > 2048) for row in counts)
    assert sorted(document_token_counts(spark, str(data_dir)).collect()) == expected


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_counts_match_reference_for_edge_cases_and_text_variants(spark, store, name):
    text_variants = [
        "a b",
        "a  b",
        " a\r\n\x0bb\t",
        "a b",
        "a\x1cb",
        "e ́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *text_variants, "<s> </s>", make_random_text(0, 400_000)]
        ),
        (None, "no id"),
        (3, "a"),
        (3, "b c"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["n_tokens", "content_digest", "salt"], F.lit("clash"))
    )
    reference_count = make_reference_counter(tokenizer_path(name))
    actual = count_tokens(docs, tokenizer_path(name), store).collect()
    assert Counter(actual) == Counter(
        (doc_id, *reference_count(text), False) for doc_id, text in rows
    )
    assert count_tokens(docs.limit(0), tokenizer_path(name), store).collect() == []


@pytest.mark.parametrize("broadcast_misses", [0, 100])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, store, monkeypatch, broadcast_misses
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_MISSES", broadcast_misses)
    path = tokenizer_path(WORDS)
    first_batch = [(n, "one two") for n in range(300)] + [
        (300, " one\n\ntwo"),
        (301, "three"),
    ]
    count_tokens(documents(spark, first_batch), path, store)
    assert sorted(row.n_tokens for row in spark.read.parquet(store).collect()) == [1, 2]

    second_batch_df = documents(
        spark, [(1, "one  two"), (2, "four five six"), (3, "four five six")]
    )
    actual = sorted(count_tokens(second_batch_df, path, store).collect())
    assert actual == [(1, 8, 2, True), (2, 13, 3, False), (3, 13, 3, False)]
    assert spark.read.parquet(store).count() == 3

    # Simulate two concurrent jobs with the same cache misses, which write each entry twice.
    cache_path = f"{store}/tokenizer_digest={TokenCounter(path).digest}"
    spark.read.schema(CACHE_SCHEMA).parquet(cache_path).write.mode("append").parquet(
        cache_path
    )
    monkeypatch.delattr(TokenCounter, "counted")
    assert sorted(count_tokens(second_batch_df, path, store).collect()) == [
        (1, 8, 2, True),
        (2, 13, 3, True),
        (3, 13, 3, True),
    ]


def test_tokenizer_change_invalidates_cache_and_truncation_is_ignored(
    spark, store, tmp_path
):
    docs = documents(spark, [(1, "in new york now"), (2, "in new  york now")])
    path = str(tmp_path / "tokenizer.json")
    tokenizer = Tokenizer.from_file(tokenizer_path(WORDS))
    tokenizer.save(path)
    assert [
        row.n_tokens for row in sorted(count_tokens(docs, path, store).collect())
    ] == [4, 4]
    tokenizer.add_special_tokens(["new york"])
    tokenizer.enable_truncation(1)
    tokenizer.save(path)
    assert [row[2:] for row in sorted(count_tokens(docs, path, store).collect())] == [
        (3, False),
        (4, False),
    ]


@pytest.mark.parametrize("hot_key", [-1, None])
def test_join_lookup_spreads_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 6400, numPartitions=64).select(
        F.lit(hot_key).cast("long").alias("key")
    )
    joined = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row[:2] for row in joined} == {(hot_key, 6400)}
    assert len(joined) == 6400 > 3 * max(Counter(row.task for row in joined).values())
