"""Tables of 64-bit keys and integer values, stored as sorted, compressed arrays with one row per shard and task.

A corpus has about as many n-grams as words. Shuffling them as individual rows would move several times the corpus
size; delta-encoding the sorted keys reduces that to a fraction of it.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from siftmill.runtime import get_parallelism

# Keys are sharded by ``key % num_shards``. ``arrays`` holds the delta-encoded quotients, then each value column.
PARTS_SCHEMA = "shard int, arrays array<array<binary>>"
PARTS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "arrays": pa.list_(pa.list_(pa.binary()))}
)
BLOCK_BYTES = 12 << 20

# Parallel int64 arrays stored as the rows of a matrix. The first row holds the keys, which are non-negative.
Entries = np.ndarray


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress integers as byte planes: all first bytes, then all second bytes, and so on."""
    min_value = int(values.min())
    shifted = (values - min_value).astype("<u8")
    byte_width = max(1, (int(shifted.max()).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(values) * byte_width
    )
    blocks = [min_value.to_bytes(8, signed=True), bytes([byte_width])]
    for plane in shifted.view(np.uint8).reshape(-1, 8).T[:byte_width]:
        blocks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*blocks, compressor.flush()])


def _decompress_byte_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[9:]), np.uint8).reshape(
        packed[8], -1
    )
    shifted = np.zeros((planes.shape[1], 8), np.uint8)
    shifted[:, : len(planes)] = planes.T
    return shifted.view("<i8").ravel() + int.from_bytes(packed[:8], signed=True)


def pack(values: np.ndarray) -> list[bytes]:
    """Compress a column as byte planes, dictionary-encoding it first if it has large values and low cardinality."""
    if values.max() > np.iinfo(np.uint32).max:
        encoded = pa.array(values).dictionary_encode()
        if 2 * len(encoded.dictionary) < len(values):
            return [
                _compress_byte_planes(encoded.indices.to_numpy()),
                _compress_byte_planes(encoded.dictionary.to_numpy()),
            ]
    return [_compress_byte_planes(values)]


def unpack(packed: list[bytes]) -> np.ndarray:
    values, *dictionary = map(_decompress_byte_planes, packed)
    return dictionary[0][values] if dictionary else values


def fast_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``keys % divisor`` via floor division, which NumPy runs several times faster for a scalar divisor."""
    return keys - keys // divisor * divisor


def partition_entries(entries: Entries, num_shards: int) -> pa.RecordBatch:
    """Partition entries by key into one ``PARTS_SCHEMA`` row per non-empty shard."""
    shard_ids = fast_mod(entries[0], num_shards).astype(np.min_scalar_type(num_shards))
    rows = []
    order = np.argsort(shard_ids, kind="stable")
    for indices in (
        np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1)
        if len(order)
        else ()
    ):
        shard_entries = entries.take(indices, axis=1)
        keys, *columns = (
            shard_entries.take(np.argsort(shard_entries[0]), axis=1)
            if (shard_entries[0, 1:] < shard_entries[0, :-1]).any()
            else shard_entries
        )
        deltas = _compress_byte_planes(np.diff(keys // num_shards, prepend=0))
        rows.append(
            {
                "shard": int(shard_ids[indices[0]]),
                "arrays": [[deltas], *map(pack, columns)],
            }
        )
    return pa.RecordBatch.from_pylist(rows, PARTS_ARROW_SCHEMA)


def read_parts(batches: Iterable[pa.RecordBatch], num_shards: int) -> Iterator[Entries]:
    """Decode each ``PARTS_SCHEMA`` row into its entries, sorted by key."""
    for batch in batches:
        for shard, arrays in zip(batch["shard"].to_pylist(), batch["arrays"]):
            deltas, *columns = map(unpack, arrays.as_py())
            yield np.stack([np.cumsum(deltas) * num_shards + shard, *columns])


def concat_into_blocks(parts: Iterable[Entries]) -> Iterator[Entries]:
    """Concatenate parts into blocks of about ``BLOCK_BYTES``."""
    buffered, buffered_bytes = [], 0
    for entries in parts:
        buffered.append(entries)
        buffered_bytes += entries.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            buffered = [np.concatenate(buffered, axis=1)]
            buffered_bytes = 0
            yield buffered.pop()
    if buffered_bytes:
        yield np.concatenate(buffered, axis=1)


def sum_by_key(entries: Entries) -> Entries:
    """Group entries by key and sum each value column. The result is sorted by key."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    group_starts = np.flatnonzero(np.diff(entries[0], prepend=-1))
    return np.vstack(
        [entries[0, group_starts], np.add.reduceat(entries[1:], group_starts, axis=1)]
    )


def combine_and_partition(
    parts: Iterable[Entries], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition a task's entries after a map-side combine, so that a hot key is emitted only once per block."""
    return (
        partition_entries(sum_by_key(block), num_shards)
        for block in concat_into_blocks(parts)
    )


def merge_shards(parts_df: DataFrame, num_shards: int) -> DataFrame:
    """Merge each shard's parts into one row, summing by key. A task holds one shard's distinct keys at a time."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for block in concat_into_blocks(read_parts(batches, num_shards)):
            merged = sum_by_key(
                block if merged is None else np.concatenate([merged, block], axis=1)
            )
        yield partition_entries(merged, num_shards)

    return (
        parts_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, PARTS_SCHEMA)
    )


def entries_to_rows(
    parts_df: DataFrame,
    num_shards: int,
    columns: Sequence[str],
    min_value: int | None = None,
) -> DataFrame:
    """Explode entries into rows of ``key`` and ``columns``, optionally requiring first column >= ``min_value``."""
    column_names = ["key", *columns]

    def explode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in read_parts(batches, num_shards):
            filtered = (
                entries
                if min_value is None
                else entries.compress(entries[1] >= min_value, axis=1)
            )
            yield pa.RecordBatch.from_arrays(list(filtered), column_names)

    return parts_df.mapInArrow(
        explode_entries, ", ".join(f"{name} bigint" for name in column_names)
    )


def choose_num_shards(df: DataFrame, num_entries: int, entries_per_shard: int) -> int:
    """Return enough shards for ``num_entries`` and all cores. The count is odd so every key bit affects the shard."""
    return max(num_entries // entries_per_shard, get_parallelism(df)) | 1
