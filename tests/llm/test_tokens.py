"""Tests for token files and sequence packing, using whole-text tokenization as the reference."""

import io
import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
    tokenizer_dir,
)
from tests.llm.corpus import tokenizer_path as path_of
from tickloom.llm import tokens
from tickloom.llm.tokens import (
    Capacity,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
    read_token_files,
    write_token_files,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (21, make_random_text(0, 20_000)),
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(path_of(name))


def encode_text(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text("  \n\n\t.,'saA1é́ \u0085 　\x1c漢!", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenize_splits_only_at_token_boundaries(name, texts):
    parts, offsets = tokens._pretokenize(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            i for part in parts[start:end].to_pylist() for i in encode_text(name, part)
        ] == encode_text(name, text)


def test_recorded_documents_round_trip_through_token_files(spark, data_root):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    ):
        ids = [*encode_text(WORDS, text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    result_df = tokens.token_file_round_trip(
        spark, str(data_root / "sf0.001"), tokenizer_dir()
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_as_standard_zstd_files(spark, store, end_id, width):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS), store, path_of(WORDS), end_id, frame_tokens=8
    )
    expected = [
        (doc_id, [*encode_text(WORDS, text), end_id]) for doc_id, text in EDGE_CASE_ROWS
    ]
    rows = read_token_files(spark, store).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == expected

    stream = io.BytesIO(
        b"".join(file.read_bytes() for file in sorted(Path(store, "data").iterdir()))
    )
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, f"<u{width}").tolist() == [
        i for _, ids in expected for i in ids
    ]


def test_writer_rolls_over_to_new_file_at_token_limit(spark, store):
    text = "some words " * 100_000
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(5)])
    write_token_files(docs_df, store, path_of(WORDS), 2, file_tokens=1)
    rows = (
        read_token_files(spark, store)
        .select("doc_id", "start", F.length("ids"))
        .collect()
    )
    assert sorted(rows) == [
        (doc_id, 200_001 * doc_id, 4 * 200_001) for doc_id in range(5)
    ]
    assert len(list(Path(store, "data").iterdir())) > 1


def test_skewed_doc_id_is_written_by_multiple_tasks(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(doc_id, "one") for doc_id in range(1000)] + [(500, "one")] * 3000
    write_token_files(documents(session, rows), store, path_of(WORDS), 2)
    written_rows = read_token_files(spark, store).orderBy("start").collect()
    assert [row[:2] for row in written_rows] == [
        (doc_id, 2 * position) for position, (doc_id, _) in enumerate(sorted(rows))
    ]
    assert (
        max(
            Counter(
                row.file for row in spark.read.parquet(f"{store}/index").collect()
            ).values()
        )
        < 1000
    )


def test_reads_only_requested_frames_and_verifies_checksums(spark, store):
    rows = [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(40)]
    write_token_files(documents(spark, rows), store, path_of(WORDS), 2, frame_tokens=1)
    # Deliberately corrupt the checksum of the first frame.
    file = min(Path(store, "data").iterdir())
    content = bytearray(file.read_bytes())
    content[-9 - 12 * struct.unpack("<I", content[-9:-5])[0] + 8] ^= 1
    file.write_bytes(content)

    requested_df = documents(spark, [(1, None), (1, None), (None, None), (99, None)])
    assert [
        unpack_token_ids(row.ids)
        for row in read_token_files(spark, store, requested_df).collect()
    ] == [[*encode_text(WORDS, rows[1][1]), 2]]
    with pytest.raises(PythonException, match="fails its checksum"):
        read_token_files(spark, store).collect()


def test_tokenizer_with_multiword_tokens_receives_unsplit_text(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "new york": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    pieces_df = tokenize_and_split(
        documents(spark, [(1, "new york")]), str(tmp_path / "phrases.json"), end_id=9
    )
    assert unpack_token_ids(pieces_df.first().ids) == [1, 9]


def assert_contiguous_sequences(rows: list, max_tokens: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= max_tokens - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packing_recorded_documents_is_lossless_and_near_optimal(spark, data_root):
    rows = tokens.sequence_packing(
        spark, str(data_root / "sf0.01"), tokenizer_dir()
    ).collect()
    expected = []
    for doc_id, text in read_table_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        ids = [*encode_text(BYTES, text), 0]
        for piece_index, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, checksum(ids[start:end]))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len(assert_contiguous_sequences(rows, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_packing_edge_case_rows_respects_all_capacity_limits(spark):
    capacity = Capacity(tokens=64, documents=3, attention=0.4)
    rows = EDGE_CASE_ROWS[:-1] + [
        (100 + n, make_random_text(n, n % 12)) for n in range(200)
    ]
    docs_df = documents(spark, rows)
    pieces_df = tokenize_and_split(docs_df, path_of(BYTES), 0, 64).withColumn(
        "offset", F.lit("clash")
    )
    packed_df = pack_pieces(pieces_df, docs_df, capacity, pool_pieces=50).persist()
    sequences = assert_contiguous_sequences(packed_df.collect(), 64)
    for pieces in sequences.values():
        assert len(pieces) <= 3
        assert (
            len(pieces) == 1 or sum(piece.length**2 for piece in pieces) <= 0.4 * 64**2
        )

    assembled = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in tokens.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        key: [i for piece in pieces for i in unpack_token_ids(piece.ids)]
        for key, pieces in sequences.items()
    }
    token_counts = Counter(i for ids in assembled.values() for i in ids)
    assert token_counts == Counter(
        i for _, text in rows for i in [*encode_text(BYTES, text), 0]
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_are_distributed_across_pools(spark, hot_id):
    docs_df = documents(
        spark,
        [(100 + n, make_random_text(n, n % 12)) for n in range(400)]
        + [(hot_id, "again")] * 400,
    )
    rows = pack_pieces(
        tokenize_and_split(docs_df, path_of(BYTES), 0, 64),
        docs_df,
        Capacity(tokens=64),
        pool_pieces=100,
    ).collect()
    assert len(rows) == 800
    assert_contiguous_sequences(rows, 64)
    duplicates_per_pool = Counter(
        row.sequence_id % 8 for row in rows if row.doc_id == hot_id
    )
    assert max(duplicates_per_pool.values()) < 100


def test_order_and_pools_of_duplicate_ids_are_independent_of_partitioning(spark, store):
    rows = [
        (num_rows, make_random_text(n % 50, n % 5))
        for num_rows in (16, 17, 3000)
        for n in range(num_rows)
    ]
    results = []
    for name, docs_df in {
        "three": documents(spark, rows),
        "one": documents(spark, rows[::-1]).coalesce(1),
    }.items():
        write_token_files(docs_df, f"{store}/{name}", path_of(WORDS), 2)
        packed_df = pack_pieces(
            tokenize_and_split(docs_df, path_of(BYTES), 0, 64),
            docs_df,
            Capacity(tokens=64),
            pool_pieces=500,
        )
        results.append(
            (
                sorted(read_token_files(spark, f"{store}/{name}").collect()),
                sorted(packed_df.collect()),
            )
        )
    assert results[0] == results[1]


def test_weights_determine_choice_among_feasible_bins():
    lengths = [70, 40, 40, 10]
    common_placements = [(0, 0), (1, 0), (1, 40)]
    assert list(pack_best_fit(lengths, Capacity(100, weights=(1, 0, 0)))) == [
        *common_placements,
        (1, 80),
    ]
    assert list(pack_best_fit(lengths, Capacity(100, weights=(0, 0, 1)))) == [
        *common_placements,
        (0, 70),
    ]


@settings(deadline=None)
@given(
    lengths=st.lists(st.integers(1, 70), max_size=60),
    capacity=st.builds(
        Capacity,
        st.just(100),
        st.integers(1, 6),
        st.sampled_from([0.5, 1.0]),
        st.tuples(*[st.integers(0, 3)] * 3),
    ),
)
def test_best_fit_assigns_each_piece_to_best_feasible_bin(lengths, capacity):
    def compute_free_fractions(piece_lengths: list[int]) -> np.ndarray:
        used = [
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        ]
        return 1 - np.divide(
            used,
            [
                capacity.tokens,
                capacity.documents,
                capacity.attention * capacity.tokens**2,
            ],
        )

    bins = defaultdict(list)
    lengths = sorted(lengths, reverse=True)
    for length, (chosen_bin, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        free_by_bin = {
            bin_id: compute_free_fractions([*piece_lengths, length])
            for bin_id, piece_lengths in bins.items()
        }
        norms = {
            bin_id: math.hypot(*free * capacity.weights)
            for bin_id, free in free_by_bin.items()
            if min(free) >= 0
        }
        if norms:
            assert norms[chosen_bin] == pytest.approx(min(norms.values()))
        else:
            assert chosen_bin == len(bins)
        assert offset == sum(bins[chosen_bin])
        bins[chosen_bin].append(length)


def test_empty_input_produces_no_tokens(spark, store):
    docs_df = documents(spark, [])
    write_token_files(docs_df, store, path_of(WORDS), 2)
    assert read_token_files(spark, store).collect() == []
    assert (
        pack_pieces(tokenize_and_split(docs_df, path_of(BYTES), 0), docs_df).collect()
        == []
    )
