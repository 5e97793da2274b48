"""Tokenize training text and write it to seekable compressed files or pack it into fixed-length sequences.

An ``ids`` column is binary and holds little-endian unsigned 32-bit token ids, readable with ``np.frombuffer``.
The only special token added is the EOS token (``end_id``). Special tokens that appear literally in a text are encoded
according to the tokenizer's configuration.
"""

import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.sharding import salt_duplicate_keys
from tickloom.llm.words import slice_batches, get_bytes_and_offsets
from tickloom.sources.storage import (
    resolve_hadoop_path,
    prepare_checkpoint_dir,
    create_scratch_dir,
)

# Encoding

_CACHE_BYTES = 48 << 20

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_BLANK = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_STOP = 8
_BYTE_CLASSES = bytes(
    _BLANK * (code in b" \n")
    | _VISIBLE * (code > 32 and code not in _UNICODE_SPACE_LEAD_BYTES)
    | _ALPHANUMERIC * bytes([code]).isalnum()
    | _STOP * (code in b".,")
    for code in range(256)
)

_PROBE_TEXT = (
    "One of the best, it's 3.14...  Or not?\n\nÉté\u00a0 (a,b).\n  x = 1,000;\nend. "
)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span: a space or newline before a visible character, and a period or
    comma after a letter or digit. Return the segments and each text's offset into the segment array.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES) + b"\0", np.uint8
    )
    is_boundary = np.zeros(len(byte_classes), bool)
    is_boundary[:-1] = (byte_classes[:-1] & _BLANK > 0) & (
        byte_classes[1:] & _VISIBLE > 0
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:] |= (byte_classes[:-1] & _ALPHANUMERIC > 0) & (
        byte_classes[1:] & _STOP > 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(boundaries, offsets)


def _encode_parts(tokenizer: Tokenizer, segments: pa.Array) -> pa.Array:
    """Tokenize each segment and return its token ids as a binary value."""
    texts = segments.to_numpy(zero_copy_only=False)
    ids = array("I")
    byte_offsets = array("q", [0])
    for start in range(0, len(texts), 128):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + 128].tolist(), add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            byte_offsets.append(4 * len(ids))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(texts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )


def make_text_encoder(
    spark: SparkSession, tokenizer: Tokenizer, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that replaces the ``text`` column with ``ids``, terminated by ``end_id``.

    Words repeat often, so each Python worker caches token ids per word. This matches whole-text encoding for tokenizers
    that pre-tokenize on word boundaries. A probe text checks this; if it fails, whole texts are encoded instead.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_encodings = tokenizer.encode_batch(
        _pretokenize(pa.array([probe]))[0].to_pylist(), add_special_tokens=False
    )
    can_split = [i for enc in probe_encodings for i in enc.ids] == tokenizer.encode(
        probe, add_special_tokens=False
    ).ids
    # Workers reuse broadcast values across tasks, so the list serves as a per-worker word cache.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, []))
    cache_schema = pa.schema({"word": pa.string(), "ids": pa.binary()})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, cache_batches = broadcast_state.value
        for batch in slice_batches(batches, limit=1 << 21):
            texts = batch["text"].fill_null("")
            segments, offsets = (
                _pretokenize(texts) if can_split else (texts, np.arange(len(texts) + 1))
            )
            words = segments.cast(pa.string()).dictionary_encode()
            cache = pa.Table.from_batches(cache_batches, cache_schema)
            matches = pc.index_in(cache["word"], words.dictionary)
            hits = matches.drop_null().to_numpy()
            misses = np.delete(np.arange(len(words.dictionary)), hits)
            new_words = words.dictionary.take(misses)
            new_entries = pa.record_batch(
                [
                    new_words,
                    _encode_parts(worker_tokenizer, new_words).cast(pa.binary()),
                ],
                cache_schema,
            )
            ids_by_word = pa.concat_arrays(
                [*cache["ids"].filter(matches.is_valid()).chunks, new_entries["ids"]]
            )
            cache_batches.append(new_entries)
            while sum(cached.nbytes for cached in cache_batches) > _CACHE_BYTES:
                cache_batches.pop(0)

            data, byte_offsets = get_bytes_and_offsets(
                ids_by_word.take(np.argsort(np.append(hits, misses))).take(
                    words.indices
                )
            )
            token_offsets = byte_offsets[offsets] // 4
            ids = np.insert(data.view("<u4"), token_offsets[1:], end_id)
            buffers = [
                None,
                pa.py_buffer(4 * (token_offsets + np.arange(len(token_offsets)))),
                pa.py_buffer(ids),
            ]
            encoded = pa.Array.from_buffers(
                pa.large_binary(), len(texts), buffers
            ).cast(pa.binary())
            yield batch.drop_columns("text").append_column("ids", encoded)
        pa.default_memory_pool().release_unused()

    return encode


# Token files

# Constants from the Zstandard seekable format: the seek table frame and footer magic numbers, the footer layout
# (frame count, flags, magic number), and the flag indicating that entries include checksums.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_FOOTER, _HAS_CHECKSUMS = "<IBI", 0x80


def to_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of ``directory`` in the form Arrow file systems expect."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return (
        file_system.makeQualified(path).toUri().toString().replace("s3a://", "s3://", 1)
    )


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = 8192,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize ``text``, append ``end_id``, and write the token ids to a new ``token_dir``, sorted by ``doc_id``.

    ``token_dir/data`` holds files of up to roughly ``file_tokens`` tokens in the Zstandard seekable format: independent
    frames of whole documents, about ``frame_tokens`` tokens each, followed by a seek table of frame sizes and
    checksums. Plain ``zstd -d`` yields the token ids, two bytes each if the vocabulary allows and four otherwise.

    ``token_dir/index`` is a Parquet table with ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``,
    ``offset`` (token offset within the file) and ``id_bytes``. It is written last and references only files from
    successful task attempts, so a lost executor cannot corrupt the output.

    Null text is treated as empty and produces only ``end_id``. Null doc ids sort first. Duplicate rows are all written,
    and rows with the same ``doc_id`` are ordered deterministically by content. A document is never split across
    frames, however long it is. Empty input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encode = make_text_encoder(spark, tokenizer, end_id)
    uri = to_arrow_uri(spark, f"{token_dir}/data")

    def write_file(
        sink: pa.NativeFile, file_name: str, encoded: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        seek_table = bytearray()
        tokens_written = 0
        for batch in encoded:
            data, byte_offsets = get_bytes_and_offsets(batch["ids"])
            ids = data.view("<u4").astype(f"<u{id_bytes}")
            offsets = byte_offsets // 4
            is_frame_start = np.diff(offsets[:-1] // frame_tokens, prepend=-1) > 0
            for start, end in pairwise([*offsets[:-1][is_frame_start], len(ids)]):
                content = ids[start:end].tobytes()
                size = sink.write(compressor.compress(content))
                seek_table += struct.pack(
                    "<III",
                    size,
                    len(content),
                    xxhash.xxh64_intdigest(content) & 0xFFFFFFFF,
                )
            locations = {
                "file": [file_name] * batch.num_rows,
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
            tokens_written += len(ids)
            if tokens_written >= file_tokens:
                break
        seek_table += struct.pack(
            _FOOTER, len(seek_table) // 12, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        sink.write(struct.pack("<II", _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        encoded = encode(batches)
        for file_idx, first_batch in enumerate(encoded):
            file_name = f"part-{partition_id:08d}-{file_idx:05d}-{attempt_id}.zst"
            with file_system.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            ) as sink:
                yield from write_file(sink, file_name, chain([first_batch], encoded))

    prepare_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    doc_locations = (
        salt_duplicate_keys(docs, "doc_id", "copy")
        .repartitionByRange("doc_id", "copy")
        .sortWithinPartitions("doc_id", "copy")
        .mapInArrow(
            write_partition, "doc_id long, file string, offset long, n_tokens long"
        )
        .checkpoint()
    )
    # File names sort in document order. The unpartitioned window has only one row per file.
    file_starts = (
        doc_locations.groupBy("file")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "file",
            (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias(
                "file_start"
            ),
        )
    )
    (
        doc_locations.join(file_starts, "file")
        .withColumns(
            {
                "start": F.col("file_start") + F.col("offset"),
                "id_bytes": F.lit(id_bytes),
            }
        )
        .select("doc_id", "start", "n_tokens", "file", "offset", "id_bytes")
        .sortWithinPartitions("start")
        .write.parquet(f"{token_dir}/index")
    )


def _read_ranges(
    source: pa.NativeFile, file_name: str, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield decompressed byte ranges from a seekable file, reading only the frames that contain them.

    Ranges must be in ascending order and must not span frames.
    """
    footer_offset = source.size() - struct.calcsize(_FOOTER)
    n_frames, flags, magic = struct.unpack(
        _FOOTER, source.read_at(struct.calcsize(_FOOTER), footer_offset)
    )
    if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
        raise ValueError(f"{file_name} does not end in a seek table")
    seek_table = np.frombuffer(
        source.read_at(12 * n_frames, footer_offset - 12 * n_frames), "<u4"
    ).reshape(n_frames, 3)
    compressed_sizes, raw_sizes, checksums = seek_table.T.astype(np.int64)
    compressed_offsets = np.cumsum(compressed_sizes) - compressed_sizes
    raw_offsets = np.cumsum(raw_sizes) - raw_sizes
    frames = np.searchsorted(raw_offsets, starts, "right") - 1

    decompressor = zstandard.ZstdDecompressor()
    loaded_frame = None
    content = b""
    for frame, start, size in zip(
        frames.tolist(), (starts - raw_offsets[frames]).tolist(), sizes.tolist()
    ):
        if frame != loaded_frame:
            loaded_frame = frame
            content = decompressor.decompress(
                source.read_at(compressed_sizes[frame], compressed_offsets[frame])
            )
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksums[frame]:
                raise ValueError(f"Frame {frame} of {file_name} fails its checksum")
        yield content[start : start + size]


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the output of ``write_token_files`` as ``doc_id``, ``start`` and ``ids``.

    If ``doc_ids`` (a DataFrame with a ``doc_id`` column) is given, only the frames containing those documents are
    fetched and decompressed. Null, unknown and duplicate ids in it add no rows. A corrupt frame or file fails the job.
    """
    uri = to_arrow_uri(spark, f"{token_dir}/data")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name in batch["file"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["file"], file_name))
                id_bytes, n_tokens = (
                    rows["id_bytes"][0].as_py(),
                    rows["n_tokens"].to_numpy(),
                )
                batch_starts = np.flatnonzero(
                    np.diff(np.cumsum(n_tokens) >> 19, prepend=-1)
                )
                with file_system.open_input_file(f"{root}/{file_name}") as source:
                    contents = _read_ranges(
                        source,
                        file_name,
                        id_bytes * rows["offset"].to_numpy(),
                        id_bytes * n_tokens,
                    )
                    for start, end in pairwise([*batch_starts, len(n_tokens)]):
                        stored_ids = (
                            np.frombuffer(next(contents), f"<u{id_bytes}")
                            for _ in range(start, end)
                        )
                        ids = pa.array(
                            [
                                token_ids.astype("<u4").tobytes()
                                for token_ids in stored_ids
                            ],
                            pa.binary(),
                        )
                        yield rows[start:end].select(["doc_id", "start"]).append_column(
                            "ids", ids
                        )

    index = spark.read.parquet(f"{token_dir}/index")
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    return index.sortWithinPartitions("start").mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    output_dir = token_dir or create_scratch_dir(spark, "tokens")
    write_token_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        output_dir,
        tokenizer_path,
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


# Packing


@dataclass(frozen=True)
class Capacity:
    """Capacity limits for a single training sequence.

    Attributes:
        tokens: Sequence length in tokens.
        documents: Maximum number of pieces. Attention kernels for packed batches require this bound.
        attention: Maximum sum of squared piece lengths, as a fraction of ``tokens`` squared. Values below 1 balance
            training step times at the cost of more sequences.
        weights: Weight of the remaining capacity in each of the three dimensions when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = Capacity.tokens
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split documents into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``.
    Only a document's first piece can be shorter than ``max_tokens``. Null text is treated as empty and produces only
    ``end_id``. Every row is tokenized, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encode = make_text_encoder(
        docs.sparkSession, Tokenizer.from_file(tokenizer_path), end_id
    )
    size, piece = F.col("size"), F.col("piece")
    end = (size - 1) % max_tokens + 1 + piece.cast("long") * max_tokens
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(encode, "doc_id long, ids binary")
        .withColumn("size", (F.length("ids") / 4).cast("long"))
        .withColumn(
            "piece",
            F.explode(
                F.sequence(F.lit(0), F.floor((size - 1) / max_tokens).cast("int"))
            ),
        )
        .withColumns(
            {
                "start": F.greatest(end - max_tokens, F.lit(0)),
                "length": F.least(end, F.lit(max_tokens)),
            }
        )
        .withColumn(
            "ids",
            F.substring(
                "ids",
                (4 * F.col("start") + 1).cast("int"),
                (4 * F.col("length")).cast("int"),
            ),
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack_best_fit(
    lengths: Iterable[int], capacity: Capacity
) -> Iterator[tuple[int, int]]:
    """Yield the best-fit bin index and token offset for each of ``lengths``, which should be in descending order.

    Among the bins that fit a piece in all three dimensions, the one whose remaining capacity would have the smallest
    weighted norm is chosen.
    """
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2],
        float,
    )
    squared_weights = (np.array(capacity.weights) / limits) ** 2
    remaining, n_bins = np.zeros((3, 0)), 0
    for length in lengths:
        required = np.array([length, 1.0, length**2])
        candidate_bins = np.flatnonzero(remaining[0, :n_bins] >= length)
        residual = remaining.take(candidate_bins, axis=1) - required[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        if fits.any():
            bin_idx = int(
                candidate_bins[
                    np.where(fits, squared_weights @ residual**2, np.inf).argmin()
                ]
            )
        else:
            if n_bins == remaining.shape[1]:
                remaining = np.hstack([remaining, np.tile(limits[:, None], n_bins + 1)])
            bin_idx, n_bins = n_bins, n_bins + 1
        offset = capacity.tokens - int(remaining[0, bin_idx])
        remaining[:, bin_idx] -= required
        yield bin_idx, offset


def pack_pieces(
    pieces: DataFrame,
    docs: DataFrame,
    capacity: Capacity = Capacity(),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Pack ``tokenize_and_split`` output into sequences by vector best-fit, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, and each pool is packed independently, longest
    piece first. This costs about one partially filled sequence per pool. ``docs`` is the source of the pieces. Only its
    ``doc_id`` column is read: the row count determines the number of pools, and rows with a duplicate id are salted by
    content to spread them across all pools. The result does not depend on the input partitioning.

    Uses ``doc_id``, ``piece`` and ``length``. Other columns pass through, but any existing ``pool``, ``sequence_id`` or
    ``offset`` column is dropped first. Ties in length are broken by ``doc_id``, nulls first. Duplicate rows are all
    packed. A piece that exceeds the capacity by itself gets its own sequence. Empty input produces no rows.
    """
    doc_ids = docs.select(F.col("doc_id").cast("long"))
    n_pools = max(-(-doc_ids.count() // pool_pieces), 1)

    # Pieces are streamed, so only three integers per piece are sent to Python and no pool is held in memory.
    @F.arrow_udf("sequence_id long, offset long")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.fill_null(0).to_pylist() for column in batch))
        )
        assignments = (
            ((piece << 42) + bin_idx * n_pools + pool, offset)
            for (piece, pool), pool_rows in groupby(rows, itemgetter(0, 1))
            for bin_idx, offset in pack_best_fit(
                map(itemgetter(2), pool_rows), capacity
            )
        )
        for chunk in batched(assignments, 1000):
            yield pa.array(
                chunk, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    # Piece indices are unique within a document, so grouping by them bounds pool size regardless of document length.
    # Pools are assigned to partitions round-robin, because hashing so few keys would cause heavy skew.
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salt_duplicate_keys(
            pieces.drop("pool", "sequence_id", "offset"),
            "doc_id",
            "sequence_id",
            counted=doc_ids,
        )
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("doc_id", "length", "sequence_id"), F.lit(n_pools)),
        )
        .repartitionById(n_partitions, (F.col("pool") + F.col("piece")).cast("int"))
        .sortWithinPartitions(
            "piece", "pool", F.desc("length"), "doc_id", "sequence_id"
        )
        .withColumn(
            "pool", assign_sequences.asNondeterministic()("piece", "pool", "length")
        )
        .withColumns(
            {"sequence_id": F.col("pool.sequence_id"), "offset": F.col("pool.offset")}
        )
        .drop("pool")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output into one row per sequence: ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    pieces = F.col("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with its sequence, offset and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = (
        tokenize_and_split(docs, tokenizer_path, end_id=0)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, docs)
