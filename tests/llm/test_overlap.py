"""Tests for word splitting, near-duplicate grouping and benchmark overlap against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    make_random_text,
    read_table_rows,
)
from tickloom.llm import near_duplicates
from tickloom.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_overlap,
    winnow,
)
from tickloom.llm.near_duplicates import (
    SimilarityConfig,
    connected_components,
    group_near_duplicates,
)
from tickloom.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, split_words

SPACED = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.mark.parametrize(
    ("separators", "pattern"), [(WHITE_SPACE, SPACED), (NON_ALPHANUMERIC, ALPHANUMERIC)]
)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aaaaAAb \n\0_.É", max_size=60), min_size=1, max_size=6
    )
)
def test_hashes_match_only_for_equal_words(separators, pattern, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(
        zip(
            (word for doc_words in expected for word in doc_words),
            words.hashes().tolist(),
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def brute_force_groups(
    rows: list[tuple], shingle_size: int, min_percent: int = 80
) -> Counter:
    shingle_sets, roots = [], {doc_id: doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        words = re.findall(SPACED, ascii_lower(text))
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[n : n + shingle_size])
                    for n in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    for (a, left), (b, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        num_shared = len(left & right)
        if roots[a] != roots[b] and 100 * num_shared >= min_percent * (
            len(left) + len(right) - num_shared
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"e{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded() -> list[tuple]:
    """Rows covering a dense cluster with outliers, a shared passage, a chain, threshold pairs, duplicates and edge cases."""
    rng = random.Random(3)
    chain = make_random_text(1, 400, 10**6).split()
    texts = [
        apply_random_edits(
            make_random_text(2, 120), rng.choice([0, 1, 1, 2, 5, 6, 7, 9]), rng
        )
        for _ in range(150)
    ]
    texts += [
        f"{make_random_text(3, 60)} {make_random_text(100 + n, rng.randrange(4, 30))}"
        for n in range(80)
    ]
    texts += [" ".join(chain[10 * n : 10 * n + 100]) for n in range(30)]
    for n in range(100):
        words = make_random_text(500 + n, 101, 10**6).split()
        texts += [" ".join(words), " ".join(words[: 81 - n % 2])]
    texts += [
        "One Two",
        "one\ttwo ",
        "one",
        "ONE",
        "É",
        "é",
        make_random_text(4, 30_000),
        apply_random_edits(make_random_text(4, 30_000), 500, rng),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-50),
        (None, "one"),
        (None, "one"),
        (7, texts[57]),
        (2**62, make_random_text(2, 120)),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, block_weight=20_000)],
    ids=["one block", "many blocks"],
)
def test_groups_match_brute_force(spark, crowded, similarity, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_ROWS", 0)
    groups = group_near_duplicates(documents(spark, crowded), similarity)
    assert Counter(groups.collect()) == brute_force_groups(
        crowded, similarity.shingle_words
    )


def make_overlapping_excerpts(count: int) -> list[tuple]:
    """Generate 100-word sliding windows with stride 13, just below the similarity threshold. Every tenth uses stride 5."""
    starts = np.cumsum([5 if n % 10 == 1 else 13 for n in range(count)]).tolist()
    return [
        (n, " ".join(f"w{pos}" for pos in range(start, start + 100)))
        for n, start in enumerate(starts)
    ]


def test_comparisons_scale_linearly_for_overlapping_excerpts(spark, monkeypatch):
    num_comparisons = spark.sparkContext.accumulator(0)
    original_are_similar = near_duplicates._are_similar
    totals = []

    def are_similar_spy(sets, left, right, min_percent):
        num_comparisons.add(len(left))
        return original_are_similar(sets, left, right, min_percent)

    def expected_groups(count: int) -> Counter:
        return Counter((n, 99, n - (n % 10 == 1), n % 10 != 1) for n in range(count))

    assert expected_groups(200) == brute_force_groups(make_overlapping_excerpts(200), 2)
    monkeypatch.setattr(near_duplicates, "_are_similar", are_similar_spy)
    for count in (1500, 3000):
        num_comparisons.value = 0
        groups = group_near_duplicates(
            documents(spark, make_overlapping_excerpts(count)), SimilarityConfig(2)
        )
        assert Counter(groups.collect()) == expected_groups(count)
        totals.append(num_comparisons.value)
    assert 1500 < totals[0] < 10 * 1500 and totals[1] < 2.2 * totals[0]


def test_empty_corpus_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, data_root):
    expected = brute_force_groups(
        read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text"), 2
    )
    assert (
        Counter(
            near_duplicates.near_duplicate_groups(
                spark, str(data_root / "sf0.001")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("task_links", [5, 1000])
def test_connected_components_collapses_long_path_to_single_root(spark, task_links):
    nodes = random.Random(0).sample(range(60), 60)
    edges = sorted([*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)])
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    roots = connected_components(
        session.createDataFrame(edges, "doc_id long, root long"), task_links
    )
    assert sorted(roots.collect()) == [*((node, 0) for node in range(1, 60)), (81, 80)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 5))
def test_winnowing_keeps_leftmost_minimum_of_each_window(ngram_hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(ngram_hashes) - window_size + 1)
    ]
    selected = winnow(
        np.array(ngram_hashes, np.uint64), np.ones(len(ngram_hashes), bool), window_size
    )
    assert selected.tolist() == sorted(
        {min(window, key=ngram_hashes.__getitem__) for window in windows}
    )


def brute_force_overlaps(
    docs: list[tuple], items: list[tuple]
) -> list[tuple[int, int, set, set]]:
    ngram_index, overlaps = {}, []
    for item_id, text in items:
        words = tuple(re.findall(ALPHANUMERIC, ascii_lower(text)))
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tuple(re.findall(ALPHANUMERIC, ascii_lower(text)))
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        overlaps.append((doc_id, len(words), hit_positions, item_ids))
    return overlaps


def test_overlap_matches_brute_force(spark):
    # A two-word vocabulary produces frequent hash ties and shared word sequences of every length.
    long_item = make_random_text(1, 40).split()
    items = [(n, make_random_text(n, 14, 2)) for n in range(8)] + [
        (10 + n, make_random_text(50 + n, n, 4)) for n in range(1, 10)
    ]
    items += [
        (30, " ".join(long_item)),
        (30, "Same ID, other text"),
        (None, "no id here"),
        (31, None),
        (32, "?!"),
    ]
    docs = [(n, make_random_text(1000 + n, n, 2 + n % 2 * 2)) for n in range(150)]
    docs += [
        (200 + n, f"before {', '.join(long_item[n : n + 9 + n % 2]).upper()} after")
        for n in range(30)
    ]
    docs += [
        (300, " ".join(long_item[:5])),
        (301, " ".join(long_item[5:12])),
        (302, make_random_text(9, 30_000) + " no id here"),
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (None, "same id other text"),
        (5, "clean"),
        (5, "clean"),
    ]
    benchmark = documents(spark, items + items[:2]).withColumnRenamed(
        "doc_id", "item_id"
    )

    actual = Counter()
    for row in find_benchmark_overlap(documents(spark, docs), benchmark).collect():
        hit_positions = tuple(
            pos for start, end in row.spans for pos in range(start, end)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)
        ] += 1
    expected = brute_force_overlaps(docs, items)
    assert actual == Counter(
        (*row, len(hit_positions), tuple(sorted(hit_positions)), tuple(sorted(ids)))
        for *row, hit_positions, ids in expected
    )


def test_contamination_matches_brute_force_on_sample_data(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    for doc_id, n_words, hit_positions, ids in brute_force_overlaps(docs, items):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, len(hit_positions), len(ids), digest, bool(hit_positions))
        )
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_contamination(spark, str(data_dir)).collect()) == sorted(
        expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    empty_benchmark = documents(spark, []).withColumnRenamed("doc_id", "item_id")
    overlap_df = find_benchmark_overlap(
        documents(spark, [(1, "some words")]), empty_benchmark
    )
    assert overlap_df.drop("text_hash").collect() == [(1, 2, 0, [], [])]


def test_empty_corpus_has_no_overlap(spark):
    benchmark = documents(spark, [(1, "some words")]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert find_benchmark_overlap(documents(spark, []), benchmark).collect() == []


def test_finds_item_at_end_of_million_word_document(spark):
    item = make_random_text(1, 12).replace("w", "item")
    benchmark = documents(spark, [(7, item)]).withColumnRenamed("doc_id", "item_id")
    overlap_df = find_benchmark_overlap(
        documents(spark, [(1, f"{make_random_text(0, 1_000_000)} {item}")]), benchmark
    )
    assert overlap_df.drop("text_hash").collect() == [
        (1, 1_000_012, 12, [(1_000_000, 1_000_012)], [7])
    ]
