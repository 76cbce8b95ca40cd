"""Array utilities for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
# Process texts in chunks of this size to keep temporary arrays small enough for the CPU cache.
CHUNK_BYTES = 1 << 19
# Multiplicative (Fibonacci) hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start index, texts) chunks of about `chunk_bytes` bytes. Texts must be non-null and are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(
        [*run_starts(end_offsets // chunk_bytes).tolist(), len(texts)]
    ):
        yield start, texts[start:stop].cast(pa.large_binary()).to_pylist()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all `keys` are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the big-endian uint64 at each byte offset. Numeric order matches lexicographic byte order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the `values` at the given ascending `offsets` from each position where all offsets are in bounds."""
    values = mix_bits(values)
    hashes = np.zeros(max(len(values) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing the upper 32 bits of each hash.

    Selection depends only on the window's contents, so identical windows select the same relative position.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & index_mask).view(np.int64)


def build_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a translation table for `Words.split` that maps `separators` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


class Words(NamedTuple):
    """Tokenized texts stored in one contiguous buffer, with a single space after each word."""

    data: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> Words:
        """Tokenize texts. Word `i` is `data[offsets[i]:offsets[i + 1] - 1]`; text `t` starts at word `text_offsets[t]`."""
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data[1:][in_word[1:] | in_word[:-1]],
            lengths_to_offsets(ends - starts + 1),
            starts.searchsorted(text_starts),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.text_offsets)

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
