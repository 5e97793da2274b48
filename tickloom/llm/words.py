"""Vectorized tokenization and 64-bit word hashing that runs inside tasks without creating a Python object per word.

Texts are processed directly as Arrow's UTF-8 bytes. Only ASCII characters act as separators and only A-Z are
lowercased, so multi-byte characters are never split or modified.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Separator sets for tokenization.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to about ``limit`` bytes of ``column``, so working arrays fit the CPU cache."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        start_rows = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1))
        for start, end in pairwise([*start_rows, batch.num_rows]):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` has the word indices ``[offsets[i], offsets[i + 1])``.

    ``loads[p]`` holds the eight lowercased bytes starting at byte ``p``; ``starts`` and ``lengths`` are in bytes.
    """

    loads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            self.loads[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.view(np.uint64) * _GOLDEN
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_chunks)
            byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunks = (
                self.loads[self.starts[word_idx] + byte_offsets]
                & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(chunks) + byte_offsets.view(np.uint64)),
                np.cumsum(extra_chunks) - extra_chunks,
            )
        return hashes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize ``texts`` into maximal runs of non-separator bytes. ``separators`` must include the space character."""
    data, offsets = get_bytes_and_offsets(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    # A space before each text separates it from the previous one; eight trailing spaces keep 8-byte reads in bounds.
    padded = b" ".join(
        [
            b"",
            *(data[start:end].data for start, end in pairwise(offsets.tolist())),
            b" " * 7,
        ]
    )
    normalized = padded.translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    loads = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    return Words(
        loads,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each word n-gram, indexed by its first word. The caller must discard n-grams that cross text boundaries."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:ngram_count]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes) + word_hashes[offset : offset + ngram_count]
    return mix64(hashes)
