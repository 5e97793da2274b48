"""Check the corpus jobs that can be expressed in SQL against their DuckDB reference queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_random_text
from tickloom.llm import duckdb_sql
from tickloom.llm.decontamination import benchmark_contamination
from tickloom.llm.hard_negatives import embedding_hard_negatives
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.neighbours import embedding_neighbours
from tickloom.llm.quantization import embedding_codes

REFERENCE_SQL = {
    embedding_neighbours: duckdb_sql.TOP_INNER_PRODUCTS,
    near_duplicate_groups: duckdb_sql.BIGRAM_DUPLICATE_GROUPS,
    benchmark_contamination: duckdb_sql.BENCHMARK_OVERLAP,
    embedding_codes: duckdb_sql.PRODUCT_CODES,
    embedding_hard_negatives: duckdb_sql.HARD_NEGATIVES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_recorded_tables(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    assert_same_rows(job(spark, str(data_dir)), run_sql(REFERENCE_SQL[job], data_dir))


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, tmp_path, job):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 60),
        f"{make_random_text(1, 60).upper()} more",
    ]
    ids = [*range(len(texts)), *range(100, 100 + len(texts) - 2), None, 8]
    vectors = [
        [1.0, -0.5],
        [1.0, -0.5],
        [0.3],
        [],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    embeddings = {
        "vec_id": [0, 1, 20, 40, 60, 80, 2, 3, None, 1],
        "embedding": [*vectors, [9.0, 9.0], [2.0, 2.0]],
    }
    embeddings["label"] = [1, 1, 2, None, 1, 1, 2, 2, None, 2]
    benchmark = {
        "item_id": [9, 10, 11, None, 12],
        "text": [make_random_text(1, 12), make_random_text(1, 30), "A", "3 14", None],
    }
    pq.write_table(
        pa.table([ids, texts * 2], schema=DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table(embeddings), tmp_path / "embeddings.parquet")
    pq.write_table(pa.table(benchmark), tmp_path / "benchmark.parquet")
    assert_same_rows(job(spark, str(tmp_path)), run_sql(REFERENCE_SQL[job], tmp_path))
