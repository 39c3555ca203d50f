"""Byte-level BPE that encodes content shared between documents only once.

Content-defined chunking with a rolling hash splits a shared passage the same way wherever it appears. Chunks that
occur in several documents are encoded once for the whole corpus. A chunk boundary may fall inside a word, so the text
around each boundary is re-encoded per document until the old and new token ids match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.llm.joins import (
    salted_join,
    prefiltered_join,
    row_key,
    split_by_key_bitmap,
)
from siftmill.llm.sharing import settle, broadcast_by_value
from siftmill.llm.texts import (
    UTF8_START_MASK,
    HASH_MULTIPLIER,
    TextBuffer,
    sizes_to_offsets,
    mix64,
    slice_batches,
    to_utf8_bytes,
)
from siftmill.llm.vocabulary import Vocabulary
from siftmill.runtime import materialize

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * HASH_MULTIPLIER).astype(
    np.uint32
)
# The hash of a 32-byte window is built recursively from the hashes of its halves.
GEAR_HASH_STRIDES = (1, 2, 4, 8, 16)
# A safe cut depends on the byte at its offset and the next one, so it is valid in a chunk with two more bytes.
BOUNDARY_CONTEXT = 2


@dataclass(frozen=True)
class Chunking:
    """Chunking settings. Chunks average 2^``size_bits`` bytes; those under ``min_shared_bytes`` are not worth reusing."""

    size_bits: int = 9
    min_shared_bytes: int = 128

    def edges(self, texts: TextBuffer) -> np.ndarray:
        """Return chunk start offsets: each text start, and each character where the last 32 bytes' gear hash is low."""
        rolling_hash = GEAR_TABLE.take(texts.bytes)
        for stride in GEAR_HASH_STRIDES:
            rolling_hash[stride:] += rolling_hash[:-stride] << stride
        is_start = (rolling_hash >> 32 - self.size_bits == 0) & texts.where(
            UTF8_START_MASK
        )
        is_start[texts.bounds] = True
        return np.flatnonzero(is_start[: texts.bounds[-1] + 1])


def repair_chunk_boundaries(
    vocabulary: Vocabulary, text: bytes, ids: np.ndarray, boundaries: list[int]
) -> np.ndarray:
    """Return the token ids of ``text``, given the ``ids`` of separately encoded chunks and their byte ``boundaries``.

    The window around each boundary doubles until its re-encoded first and last tokens match the existing ones. The
    window always ends at safe cuts, so a match guarantees an exact result rather than being a heuristic.
    """
    token_offsets = sizes_to_offsets(vocabulary.token_lengths[ids])
    safe_cuts = np.concatenate(
        [[0], np.flatnonzero(vocabulary.safe_cuts(text)), [len(text)]]
    )
    parts, cursor = [], 0
    for boundary in boundaries:
        if boundary <= token_offsets[cursor]:
            continue
        left = safe_cuts.searchsorted(boundary - BOUNDARY_CONTEXT, "right") - 1
        right = safe_cuts.searchsorted(boundary)
        radius = 1
        while True:
            start = max(safe_cuts[max(left - radius, 0)], token_offsets[cursor])
            end = safe_cuts[min(right + radius, len(safe_cuts) - 1)]
            first, last = token_offsets.searchsorted((start, end))
            window_ids = vocabulary.encode(text[start:end].decode())
            start_matches = (
                first == cursor
                or token_offsets[first] == start
                and window_ids[0] == ids[first]
            )
            end_matches = (
                end == len(text)
                or token_offsets[last] == end
                and window_ids[-1] == ids[last - 1]
            )
            if start_matches and end_matches:
                break
            radius *= 2
        parts += [ids[cursor:first], window_ids]
        cursor = last
    return np.concatenate([*parts, ids[cursor:]])


def encode_with_cached_spans(
    vocabulary: Vocabulary, text: bytes, cached_spans: list[tuple[int, int, np.ndarray]]
) -> np.ndarray:
    """Encode ``text``, reusing ``cached_spans``, a sorted list of already encoded (start, end, ids) spans."""
    if not cached_spans:
        return vocabulary.encode(text.decode())
    parts, boundaries = [], [0]
    for start, end, ids in cached_spans:
        parts += (
            [vocabulary.encode(text[boundaries[-1] : start].decode()), ids]
            if start > boundaries[-1]
            else [ids]
        )
        boundaries += [start, end]
    parts.append(vocabulary.encode(text[boundaries[-1] :].decode()))
    return repair_chunk_boundaries(
        vocabulary,
        text,
        np.concatenate(parts),
        [boundary for boundary in boundaries if boundary < len(text)],
    )


def _find_chunk_occurrences(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Return (row, start, end, digest) for each chunk that is long enough to reuse."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            buffer = TextBuffer(batch["text"])
            boundaries = chunking.edges(buffer)
            text_idx = np.searchsorted(buffer.bounds, boundaries[:-1], "right") - 1
            starts, ends = boundaries[:-1], np.minimum(
                boundaries[1:], buffer.bounds[text_idx + 1] - 1
            )
            is_long_enough = ends - starts >= max(chunking.min_shared_bytes, 1)
            text_idx, starts, ends = (
                text_idx[is_long_enough],
                starts[is_long_enough],
                ends[is_long_enough],
            )
            digests = [
                xxhash.xxh3_128_digest(buffer.raw[start:end])
                for start, end in zip(starts, ends)
            ]
            spans = [
                pa.array(positions - buffer.bounds[text_idx], pa.int32())
                for positions in (starts, ends)
            ]
            chunks = pa.StructArray.from_arrays(
                [*spans, pa.array(digests, pa.binary())], ["start", "end", "digest"]
            )
            offsets = pa.array(np.searchsorted(starts, buffer.bounds), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch["row"],
                    "chunks": pa.ListArray.from_arrays(offsets, chunks),
                }
            )

    row_key_type = texts.schema["row"].dataType.simpleString()
    schema = (
        f"row {row_key_type}, chunks array<struct<start int, end int, digest binary>>"
    )
    return materialize(texts.mapInArrow(split_into_chunks, schema)).select(
        "row", F.inline("chunks")
    )


def _encode_shared_chunks(
    texts: DataFrame,
    occurrences: DataFrame,
    vocabulary_bc: Broadcast,
    id_dtype: np.dtype,
) -> DataFrame:
    """Return (digest, size, ids) for each chunk that occurs more than once, encoded from one text that contains it."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = batch["chunks"].flatten()
            text_indices, text_bytes = batch[
                "chunks"
            ].value_parent_indices().to_pylist(), to_utf8_bytes(batch["text"])
            spans = zip(
                text_indices,
                chunks.field("start").to_pylist(),
                chunks.field("end").to_pylist(),
            )
            ids = [
                vocabulary_bc.value.encode(text_bytes[text_idx][start:end].decode())
                for text_idx, start, end in spans
            ]
            columns = {name: chunks.field(name) for name in ("digest", "size")}
            yield pa.RecordBatch.from_pydict(
                columns | {"ids": [tokens.astype(id_dtype).tobytes() for tokens in ids]}
            )

    chunk_counts = occurrences.groupBy("digest").agg(
        F.count("*").alias("size"), F.min(F.struct("row", "start", "end")).alias("at")
    )
    chunks_agg = F.collect_list(F.struct("digest", "size", "at.start", "at.end")).alias(
        "chunks"
    )
    chunks_by_row = settle(
        chunk_counts.where(F.col("size") > 1).groupBy("at.row").agg(chunks_agg)
    )
    source_texts = prefiltered_join(texts, chunks_by_row, "row").dropDuplicates(["row"])
    return settle(
        source_texts.mapInArrow(encode_chunks, "digest binary, size bigint, ids binary")
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, chunking: Chunking = Chunking()
) -> DataFrame:
    """Tokenize each document into a row of ``doc_id``, ``ids`` (packed little-endian uint32) and ``reused_bytes``.

    The ids match the output of ``tokenizers`` for the full text, without added special tokens. Only hashes, the ids of
    shared chunks and the texts that contain a shared chunk are shuffled.

    A null or empty text has no ids. Duplicate rows and null ``doc_id`` values are preserved. Other columns are
    ignored. Empty input gives empty output.
    """
    if not vocabulary.is_byte_level:
        raise ValueError("Joins can be repaired only with a byte-level vocabulary.")
    vocabulary_bc = broadcast_by_value(documents.sparkSession, vocabulary)
    id_dtype = np.min_scalar_type(vocabulary.size - 1)
    texts = documents.select(
        row_key().alias("row"), F.make_valid_utf8("text").alias("text")
    )
    occurrences = _find_chunk_occurrences(texts, chunking)
    encoded_chunks = _encode_shared_chunks(texts, occurrences, vocabulary_bc, id_dtype)
    candidates, _ = split_by_key_bitmap(occurrences, encoded_chunks, "digest")
    sorted_spans_agg = F.array_sort(
        F.collect_set(F.struct("start", "end", "ids"))
    ).alias("known")
    cached_spans = settle(
        salted_join(candidates.distinct(), encoded_chunks, "digest", "row")
        .groupBy("row")
        .agg(sorted_spans_agg)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = batch["known"].flatten()
            starts, ends, packed_ids = (
                chunks.field(name).to_pylist() for name in ("start", "end", "ids")
            )
            spans = list(
                zip(
                    starts,
                    ends,
                    (np.frombuffer(tokens, id_dtype) for tokens in packed_ids),
                )
            )
            span_offsets = sizes_to_offsets(
                batch["known"].value_lengths().fill_null(0).to_numpy()
            )
            ids, reused_bytes = [], []
            for text, (first, last) in zip(
                to_utf8_bytes(batch["text"]), pairwise(span_offsets)
            ):
                ids.append(
                    encode_with_cached_spans(
                        vocabulary_bc.value, text, spans[first:last]
                    )
                    .astype("<u4")
                    .tobytes()
                )
                reused_bytes.append(sum(ends[first:last]) - sum(starts[first:last]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "ids": ids, "reused_bytes": reused_bytes}
            )

    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    texts_with_spans = prefiltered_join(texts, cached_spans, "row", "left").select(
        doc_id, "text", "known"
    )
    return texts_with_spans.mapInArrow(
        encode_texts, "doc_id bigint, ids binary, reused_bytes bigint"
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode ``ids`` from ``encode_documents`` back to text, including special tokens. Null input returns null."""
    vocabulary_bc = broadcast_by_value(spark, vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            decode_ids = vocabulary_bc.value.decode
            texts = (
                (
                    decode_ids(np.frombuffer(item.as_buffer(), "<u4"))
                    if item.is_valid
                    else None
                )
                for item in batch
            )
            yield pa.array(texts, pa.string(), size=len(batch))

    return decode(ids)
