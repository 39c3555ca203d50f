"""Vectorized word splitting and hashing over batches of texts stored as flat byte arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
PADDING = b"\n" * 8
MAX_VECTOR_HASH_BYTES = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for ``TextBuffer.where`` that matches the given byte values."""
    value_set = set(byte_values)
    return bytes(value in value_set for value in range(256))


NON_WHITESPACE_MASK = build_byte_mask(set(range(256)) - set(WHITESPACE.encode()))
UTF8_START_MASK = build_byte_mask(value for value in range(256) if value & 0xC0 != 0x80)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. The ``offsets`` must cover all values; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_keys`` for each query, returning the positions and a mask of which were found."""
    if not len(sorted_keys):
        return np.zeros(len(queries), np.int64), np.zeros(len(queries), np.bool_)
    positions = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return positions, sorted_keys[positions] == queries


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``max_bytes`` each, to bound a task's memory usage."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        if len(batch)
        for text_slice in iter_text_slices(batch["text"], max_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words in a ``TextBuffer``. Text i has the spans at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """Newline-terminated texts concatenated into one buffer. Text i starts at byte offset ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        self.parts = to_utf8_bytes(texts)
        self.raw = b"\n".join([*self.parts, PADDING])
        self.bounds = sizes_to_offsets([len(part) + 1 for part in self.parts])
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.octets = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a lookup table from ``build_byte_mask``."""
        return np.frombuffer(self.raw.translate(lookup_table), np.bool_)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask[: self.bounds[-1]], self.bounds, np.int64)

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Return the spans of consecutive bytes in ``word_mask``. By default, split on ASCII whitespace."""
        edges = np.flatnonzero(
            np.diff(
                self.where(NON_WHITESPACE_MASK) if word_mask is None else word_mask,
                prepend=False,
            )
        )
        starts = np.ascontiguousarray(edges[::2])
        return WordSpans(
            starts, edges[1::2] - starts, np.searchsorted(starts, self.bounds)
        )

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span, packed into a uint64."""
        return self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word, covering its full length."""
        starts, lengths = words.starts, words.lengths
        hashes = mix64(
            self.leading_bytes(starts, lengths)
            + lengths.astype(np.uint64) * HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, MAX_VECTOR_HASH_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.leading_bytes(
                    starts[pending] + offset, lengths[pending] - offset
                )
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.raw[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive word hashes, indexed by start position."""
    window_hashes = word_hashes
    for shift in range(1, ngram_size):
        window_hashes = mix64(
            window_hashes[:-1] * HASH_MULTIPLIER + word_hashes[shift:]
        )
    return window_hashes


def repeated_ngram_mask(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    text_ids = offsets_to_segment_ids(offsets)
    window_hashes = ngram_hashes(word_hashes, ngram_size)
    valid_starts = np.flatnonzero(
        text_ids[: len(window_hashes)] == text_ids[ngram_size - 1 :]
    )
    keys = (
        window_hashes[valid_starts]
        + text_ids[valid_starts].astype(np.uint64) * HASH_MULTIPLIER
    )
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)
    mask = np.zeros(len(word_hashes), np.bool_)
    mask[valid_starts[is_repeated, None] + np.arange(ngram_size)] = True
    return mask
