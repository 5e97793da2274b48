"""Tests for toxicity scoring, using brute-force TF-IDF cosine similarity as the reference."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import pairwise_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    make_random_text,
    read_table_rows,
)
from tickloom.llm import toxicity
from tickloom.llm.toxicity import ExampleIndex, Examples, score_toxicity


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(0)
    matrix = rng.random((600, 80)) * (
        rng.random((600, 80)) < np.repeat([0.1, 0.01], 40)
    )
    matrix[:, 0] += 0.01
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[300:330] = matrix[3]
    examples, queries = matrix[:500], matrix[::3]
    index = ExampleIndex.build(
        *np.nonzero(examples), examples[examples > 0], examples.shape, block_size=8
    )
    assert 0 < len(index.block_max) < 80
    _, neighbours, similarities = index.nearest(
        *np.nonzero(queries), queries[queries > 0], len(queries), 7
    )
    cosines = queries @ examples.T
    expected = np.argsort(-cosines.round(9), kind="stable")[:, :7]
    assert neighbours.tolist() == expected.ravel().tolist()
    assert similarities == pytest.approx(
        np.take_along_axis(cosines, expected, 1).ravel()
    )


def test_indexing_memory_scales_with_postings_not_dense_matrix_size():
    rng = np.random.default_rng(0)
    n_examples = 4096
    n_terms = 3000
    terms_per_example = 150
    terms = np.concatenate(
        [
            rng.choice(n_terms, terms_per_example, replace=False)
            for _ in range(n_examples)
        ]
    ).astype(np.int32)
    ids = np.arange(n_examples)
    counts = np.ones(len(terms), np.uint8)
    examples = Examples(
        ids,
        ids % 2,
        np.full(n_examples, terms_per_example),
        terms,
        counts,
        pd.RangeIndex(n_terms),
    )
    tracemalloc.start()
    try:
        index = examples.indexed(np.ones(n_terms))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(terms)
    _, neighbours, similarities = index.nearest(
        np.zeros(terms_per_example, int),
        terms[-terms_per_example:],
        np.ones(terms_per_example),
        1,
        1,
    )
    assert (neighbours.tolist(), similarities.tolist()) == (
        [n_examples - 1],
        [pytest.approx(terms_per_example**0.5)],
    )


def compute_unit_vectors(
    texts: dict[int, str], labels: dict[int, int], relevance: bool
) -> dict[int, dict]:
    term_counts = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower(text).encode())
        term_counts[doc_id] = Counter(
            [*words, *((word[:n],) for word in words for n in (5, 7) if len(word) >= n)]
        )
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    doc_freq_by_label = Counter(
        (term, label)
        for doc_id, label in labels.items()
        for term in term_counts[doc_id]
    )

    def compute_term_weight(term, count: int) -> float:
        n_clean = doc_freq_by_label[term, 0]
        n_toxic = doc_freq_by_label[term, 1]
        toxic_rate = sum(labels.values()) / len(labels)
        expected_toxic = toxic_rate * (n_clean + n_toxic)
        odds = (
            relevance
            * max(
                n_toxic
                - 1
                - expected_toxic
                - 3 * math.sqrt(expected_toxic * (1 - toxic_rate)),
                0,
            )
            / max(n_clean, 1)
        )
        return (
            (1 + math.log(count))
            * (1 + math.log((1 + len(texts)) / (1 + doc_freq[term])))
            * math.log2(2 + odds)
        )

    vectors = {
        doc_id: {term: compute_term_weight(term, n) for term, n in terms.items()}
        for doc_id, terms in term_counts.items()
    }
    norms = {doc_id: math.hypot(*vector.values()) for doc_id, vector in vectors.items()}
    return {
        doc_id: {term: x / norms[doc_id] for term, x in vector.items()}
        for doc_id, vector in vectors.items()
    }


@pytest.mark.parametrize("relevance", [False, True])
def test_neighbours_similarities_and_votes_match_full_vocabulary_reference(
    spark, data_root, relevance
):
    input_dir = data_root / "sf0.001"
    labels = dict(read_table_rows(input_dir, "labels", "doc_id", "toxic"))
    vectors = compute_unit_vectors(
        dict(read_table_rows(input_dir, "documents", "doc_id", "text")),
        labels,
        relevance,
    )
    docs_df, labels_df = (
        spark.read.parquet(f"{input_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    rows = score_toxicity(docs_df, labels_df, relevance=relevance).collect()
    assert len(rows) == len(vectors)

    vote_log_odds = []
    for row in rows:
        query = vectors[row.doc_id]
        cosines = {
            n: sum(
                query[term] * vectors[n][term]
                for term in query.keys() & vectors[n].keys()
            )
            for n in labels
        }
        nearest = sorted(
            filter(cosines.get, labels), key=lambda n: (-round(cosines[n], 10), n)
        )[:10]
        assert [tuple(neighbour) for neighbour in row.evidence] == [
            (n, pytest.approx(cosines[n]), labels[n]) for n in nearest
        ]
        weights = {n: (1.02 - cosines[n]) ** -2 for n in nearest}
        vote_share = 0.01 + 0.98 * sum(weights[n] * labels[n] for n in nearest) / (
            sum(weights.values()) or 1
        )
        vote_log_odds.append(math.log(vote_share / (1 - vote_share)))
    score_log_odds = [math.log(row.score / (1 - row.score)) for row in rows]
    assert np.polyval(
        np.polyfit(vote_log_odds, score_log_odds, 1), vote_log_odds
    ) == pytest.approx(score_log_odds)


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = toxicity.toxicity_scores(spark, str(data_root / "sf0.1"))
    rows = scores_df.where(F.col("held_out")).join(labels_df, "doc_id").collect()
    assert (
        pairwise_auc([{"label": row.toxic, "prob_up": row.score} for row in rows])
        > 0.95
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.97
    assert np.mean([row.score - row.toxic for row in rows]) == pytest.approx(
        0, abs=0.02
    )
    assert not {example.doc_id for row in rows for example in row.evidence} & {
        row.doc_id for row in rows
    }


def test_scoring_handles_edge_case_rows_and_labels(spark):
    # "grumblex" is a made-up word that stands in for a toxic term.
    rows = [
        (n, make_random_text(n, 40) + " grumblex" * (n % 4 == 0)) for n in range(80)
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (100, make_random_text(0, 30_000) + " GRUMBLEXES" * 700)
    ] * 2
    label_rows = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    scored = score_toxicity(docs_df, labels_df, max_examples=60).collect()
    assert len(scored) == len(rows + edge_case_rows)
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == [
        *range(0, 80, 4),
        100,
        100,
    ]
    assert all(row.evidence[0].toxic == 1 for row in scored if row.doc_id == 100)
    assert [
        row.score for row in score_toxicity(docs_df, labels_df.limit(0)).collect()
    ] == pytest.approx([0.01] * len(scored))


def test_empty_input_produces_no_scores(spark):
    assert score_toxicity(
        documents(spark, []), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    ).isEmpty()
