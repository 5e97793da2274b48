"""End-to-end tests for the corpus pipeline on synthetic data and empty tables."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text, tokenizer_dir


def write_inputs(
    spark, data_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path, store):
    # The toxic word and the password are fake test values.
    clean = [(n, make_random_text(n, 100)) for n in range(60)] + [
        *enumerate(EDGE_CASE_TEXTS, start=60),
        (None, "no id"),
    ]
    clean += [
        (70, make_random_text(70, 20_000)),
        (71, "a clean text whose id comes again"),
    ]
    toxic = [
        (100 + n, f"{make_random_text(100 + n, 100)} grumblex") for n in range(25)
    ] + [(71, "grumblex"), (None, "grumblex")]
    duplicates = [
        (200, make_random_text(1, 100).upper()),
        (201, f"{make_random_text(2, 100)} more"),
        clean[3],
    ]
    contaminated = [(300, f"{make_random_text(300, 100)} {make_random_text(999, 12)}")]
    secrets = [(400, "the password=madeup123 here")]
    redacted = [(400, "the [REDACTED] here")]
    labels = [(n, 0) for n in range(50)] + [(100 + n, 1) for n in range(20)]
    data_dir = write_inputs(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated + secrets,
        labels,
        [(1, make_random_text(999, 30))],
    )
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    packed_df = corpus_pipeline.run(spark, data_dir, store, tokenizer_dir())
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )

    expected_by_stage = [
        clean + duplicates + contaminated + secrets,
        clean + contaminated + secrets,
        clean + secrets,
        clean + redacted,
    ]
    for (stage_name, _), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        actual_df = spark.read.parquet(f"{store}/{stage_name}")
        expected_df = documents(spark, rows).withColumn("n_chars", F.length("text"))
        assert actual_df.dtypes == expected_df.dtypes
        assert Counter(actual_df.collect()) == Counter(
            expected_df.collect()
        ), stage_name
    first_pieces = packed_df.filter(F.col("piece") == 0).collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in expected_by_stage[-1]
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, [], [], []), None, tokenizer_dir()
        ).collect()
        == []
    )
