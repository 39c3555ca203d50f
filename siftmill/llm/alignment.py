"""Align two tokenizations of the same texts, for distillation between models with different vocabularies.

Each text is encoded with a byte-level BPE (side A) and a SentencePiece model (side B). Token boundaries shared by both
sides split it into groups that decode to the same bytes. Groups are found by divide and conquer: binary search locates
a shared boundary near the middle of an interval, both halves are split recursively, and an interval with no shared
boundary is a group. All intervals at the same depth are split at once, so the recursion is a short vectorized loop.
Encoding costs more than splitting, so when neither side can merge across words, each distinct word in a batch is
encoded only once.

A link is the pair of last tokens in a group. They end at the same offset, so one is a suffix of the other, and the
vocabularies alone bound the number of distinct links in any corpus. This makes the link counts safe to broadcast.
"""

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from siftmill.llm.distinct_words import DistinctWords
from siftmill.llm.sharing import broadcast_by_value
from siftmill.llm.sorted_arrays import sum_by_key
from siftmill.llm.texts import (
    segments_to_binary,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    iter_text_slices,
    to_utf8_bytes,
)
from siftmill.llm.vocabulary import Vocabulary
from siftmill.sources.files import to_arrow_uri

SENTENCEPIECE_SPACE = "\u2581"
# Small enough for a slice's token offsets to stay in the CPU cache during binary search.
SLICE_BYTES = 1 << 18
# Larger encoding batches have a higher share of duplicate words.
ENCODED_BYTES = 1 << 23
ALIGNMENT_FIELDS = ("a_ids", "b_ids", "a_cuts", "b_cuts", "byte_cuts")
SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"
)
EMPTY_IDS = np.empty(0, np.int32)


class SentencePieceModel:
    """A SentencePiece model meant to be broadcast. Each Python worker loads it once, on first use."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self.size = self.processor.get_piece_size()

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "size": self.size}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token id. U+2581 maps to a space, and the byte-fallback piece <0xHH> to the byte HH."""

        def decode_piece(token_id: int) -> bytes:
            piece = self.processor.id_to_piece(token_id)
            if self.processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(SENTENCEPIECE_SPACE, " ").encode()

        return pa.array(map(decode_piece, range(self.size)), pa.large_binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether a word is always encoded to the same pieces, regardless of context.

        This requires that no piece spans a word boundary. Unigram models, detected by their support for n-best
        encoding, never qualify because they compare rounded score sums over the whole text.
        """
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return not any(
                b" " in piece.lstrip(b" ") for piece in self.token_bytes.to_pylist()
            )
        return False

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.int32)


def load_sentencepiece_model(
    spark: SparkSession, name: str, model_dir: str | None = None
) -> SentencePieceModel:
    """Load a model from ``model_dir``, a local path or URI that defaults to ``$TOKENIZER_DIR``."""
    path = f"{model_dir or os.environ['TOKENIZER_DIR']}/{name}"
    filesystem, fs_path = FileSystem.from_uri(
        to_arrow_uri(spark, path) if "://" in path else os.path.abspath(path)
    )
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        return SentencePieceModel(stream.readall())


def _find_middle_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the shared interior boundary nearest the middle of each ``a_ends`` interval, or 0 if none.

    Candidates are probed outwards from the middle, twice as many per round, and looked up in B by binary search.
    """
    boundaries, num_probed = np.zeros_like(low), 0
    pending = np.flatnonzero(high - low > 1)
    while len(pending):
        steps = np.arange(num_probed, 2 * num_probed + 1)
        first = low[pending, None] + 1
        last = high[pending, None] - 1
        probes = np.clip(
            (first + last) // 2 + (steps + 1) // 2 * np.where(steps % 2, 1, -1),
            first,
            last,
        )
        offsets = a_ends[probes]
        is_shared = b_ends[np.searchsorted(b_ends, offsets)] == offsets
        has_match = is_shared.any(axis=1)
        num_probed = 2 * num_probed + 1
        boundaries[pending[has_match]] = probes[
            has_match, is_shared[has_match].argmax(axis=1)
        ]
        pending = pending[~has_match & ((last - first)[:, 0] >= num_probed)]
    return boundaries


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative token count of each side at the end of each group.

    ``a_ends[i]`` is the byte offset after i tokens of A, and likewise for B. ``text_offsets`` holds the A token offsets
    of the start of each text and the end of the last one. B must have a token boundary at each of these positions.
    """
    text_bounds = np.unique(text_offsets)
    is_group_end = np.zeros(len(a_ends), np.bool_)
    low, high = text_bounds[:-1], text_bounds[1:]
    while len(low):
        mid = _find_middle_boundary(a_ends, b_ends, low, high)
        is_group_end[high[mid == 0]] = True
        halves = np.column_stack([low, mid, mid, high])[mid > 0].reshape(-1, 2)
        low, high = halves[:, 0], halves[:, 1]
    a_cuts = np.flatnonzero(is_group_end)
    return a_cuts, np.searchsorted(b_ends, a_ends[a_cuts])


def _concat_token_bytes(token_bytes: pa.Array, ids: np.ndarray) -> bytes:
    tokens = token_bytes.take(ids)
    return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.astype(np.int32, copy=False)
    )


class TokenizerPair:
    """The two tokenizers of an alignment. A link is encoded as ``a_id * b.size + b_id``."""

    def __init__(self, a: Vocabulary, b: SentencePieceModel):
        self.a, self.b = a, b
        self.link_type = np.min_scalar_type(a.size * b.size).newbyteorder("<")

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b, "link_type": self.link_type}

    def possible_links(self) -> int:
        """Count the token pairs that can end at the same offset, i.e. where one is a suffix of the other."""
        a, b = (
            Counter(tokenizer.token_bytes.to_pylist()) for tokenizer in (self.a, self.b)
        )
        num_b_suffixes = sum(
            count * b[token[start:]]
            for token, count in a.items()
            for start in range(len(token))
        )
        num_a_proper_suffixes = sum(
            count * a[token[start:]]
            for token, count in b.items()
            for start in range(1, len(token))
        )
        return num_b_suffixes + num_a_proper_suffixes

    def _encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return EMPTY_IDS, EMPTY_IDS
        a_ids = self.a.encode_plain(f" {text}")
        b_ids = self.b.encode(text)
        expected = f" {text}".encode()
        if (
            _concat_token_bytes(self.a.token_bytes, a_ids)
            == expected
            == _concat_token_bytes(self.b.token_bytes, b_ids)
        ):
            return a_ids, b_ids
        return EMPTY_IDS, EMPTY_IDS

    @cached_property
    def _token_lengths(self) -> list[np.ndarray]:
        return [
            pc.binary_length(tokenizer.token_bytes).to_numpy()
            for tokenizer in (self.a, self.b)
        ]

    def _encode_all(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Batch version of ``_encode``. A text whose words do not all round-trip is encoded individually."""
        if not self.b.keeps_words_apart or any(" " in token for token in self.a.added):
            return list(map(self._encode, texts.to_pylist()))
        words = DistinctWords(to_utf8_bytes(texts))
        encoded_lines = list(map(self._encode, words.lines))
        ids_by_side = (
            words.assemble(
                [ids[side] for ids in encoded_lines], self._token_lengths[side]
            )
            for side in range(2)
        )
        return [
            self._encode(text.as_py()) if a_ids is None else (a_ids, b_ids)
            for text, a_ids, b_ids in zip(texts, *ids_by_side, strict=True)
        ]

    def align(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield the ``ALIGNMENT_FIELDS`` of each text, one slice of texts at a time."""
        for batch in (
            texts[text_slice] for text_slice in iter_text_slices(texts, ENCODED_BYTES)
        ):
            encoded = self._encode_all(batch)
            yield from (
                self._cut(encoded[text_slice])
                for text_slice in iter_text_slices(batch, SLICE_BYTES)
            )

    def _cut(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> pa.StructArray:
        ids_by_side = list(zip(*encoded, strict=True))
        a_ids, b_ids = (np.concatenate(side, dtype=np.int32) for side in ids_by_side)
        a_offsets, b_offsets = (
            sizes_to_offsets([len(ids) for ids in side]) for side in ids_by_side
        )
        a_lengths, b_lengths = self._token_lengths
        a_ends = sizes_to_offsets(a_lengths[a_ids])
        b_ends = sizes_to_offsets(b_lengths[b_ids])
        a_cuts, b_cuts = find_shared_boundaries(a_ends, b_ends, a_offsets)
        group_offsets = np.searchsorted(a_cuts, a_offsets, side="right")
        text_idx = offsets_to_segment_ids(group_offsets)
        cuts = (
            a_cuts - a_offsets[text_idx],
            b_cuts - b_offsets[text_idx],
            a_ends[a_cuts] - a_ends[a_offsets][text_idx],
        )
        columns = [
            _to_list_array(a_ids, a_offsets),
            _to_list_array(b_ids, b_offsets),
            *(_to_list_array(values, group_offsets) for values in cuts),
        ]
        return pa.StructArray.from_arrays(columns, ALIGNMENT_FIELDS)

    @cached_property
    def _numerals(self) -> pa.Array:
        """Serialized ids. Entry 3 * id ends in a comma; the next two terminate side A and side B of a group."""
        ids = range(max(self.a.size, self.b.size))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in ",|;"],
            pa.large_binary(),
        )

    def summarize(self, alignments: pa.StructArray) -> pa.StructArray:
        """Return a ``SUMMARY_SCHEMA`` struct for each alignment."""
        list_columns = [alignments.field(name) for name in ALIGNMENT_FIELDS[:4]]
        a_offsets, b_offsets, group_offsets, _ = (
            sizes_to_offsets(pc.list_value_length(column).to_numpy())
            for column in list_columns
        )
        a_ids, b_ids, a_cuts, b_cuts = (
            column.flatten().to_numpy() for column in list_columns
        )
        text_idx = offsets_to_segment_ids(group_offsets)
        a_cuts = a_cuts + a_offsets[text_idx]
        b_cuts = b_cuts + b_offsets[text_idx]
        a_sizes = np.diff(a_cuts, prepend=0)
        b_sizes = np.diff(b_cuts, prepend=0)

        entries = np.empty(len(a_ids) + len(b_ids), np.int32)
        entries[np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = (
            3 * a_ids
        )
        entries[np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)] = 3 * b_ids
        entries[a_cuts + b_cuts - b_sizes - 1] += 1
        entries[a_cuts + b_cuts - 1] += 2
        serialized = (
            _concat_token_bytes(self._numerals, entries[start:end])
            for start, end in pairwise(a_offsets + b_offsets)
        )
        digests = pa.array(
            [
                hashlib.sha256(line[:-1]).hexdigest() if line else ""
                for line in serialized
            ],
            pa.string(),
        )

        links = (
            a_ids[a_cuts - 1].astype(np.int64) * self.b.size + b_ids[b_cuts - 1]
        ).astype(self.link_type)
        columns = [
            np.diff(a_offsets),
            np.diff(b_offsets),
            np.diff(group_offsets),
            digests,
            segments_to_binary(links, group_offsets),
        ]
        return pa.StructArray.from_arrays(
            columns, [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]
        )


class TokenAligner:
    """Aligns DataFrame texts with a pair of tokenizers and counts the links between their token ids."""

    def __init__(self, spark: SparkSession, a: Vocabulary, b: SentencePieceModel):
        self.pair = TokenizerPair(a, b)
        self._shared = broadcast_by_value(spark, self.pair)

    def with_alignment(self, documents: DataFrame) -> DataFrame:
        """Add an ``alignment`` column, a struct of five arrays computed from the full ``text``.

        ``a_ids`` encodes the text with a leading space. ``b_ids`` encodes the text as is, since that model adds the
        space itself. Neither side adds special tokens, and special token strings in a text are treated as plain text.
        Group i ends after ``a_cuts[i]`` tokens of A, ``b_cuts[i]`` tokens of B and ``byte_cuts[i]`` bytes, including
        the leading space.

        All arrays are empty if the text is null, empty or invalid UTF-8, or does not round-trip byte for byte on both
        sides (e.g. it contains U+2581). Texts of any length are aligned in full within their row. Duplicate rows and
        other columns are preserved, and an existing ``alignment`` column is replaced. Empty input gives empty output.
        """
        pair_bc = self._shared

        @F.arrow_udf(", ".join(f"{name} array<int>" for name in ALIGNMENT_FIELDS))
        def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from pair_bc.value.align(texts)

        return documents.withColumn("alignment", align(F.try_validate_utf8("text")))

    def summary(self, alignment: Column) -> Column:
        """Return an alignment's token and group counts, the SHA-256 of its groups, and its packed ``links``.

        Groups are serialized as ``a1,a2|b1;a3|b2,b3`` for hashing. The digest is an empty string if there are no
        tokens. When applied directly to the output of ``with_alignment``, both UDFs run in the same worker.
        """
        pair_bc = self._shared

        @F.arrow_udf(SUMMARY_SCHEMA)
        def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(pair_bc.value.summarize, batches)

        return summarize(alignment)

    def count_links(self, summaries: DataFrame) -> DataFrame:
        """Aggregate the ``links`` of all rows into a vocabulary mapping table: (a_id, b_id, count, is_best).

        ``is_best`` flags the highest count for each b_id, including ties. Links are pre-aggregated per partition, so
        even the most frequent pair contributes only one row per task to the shuffle.
        """
        link_type = self.pair.link_type
        b_vocab_size = self.pair.b.size

        def count_partition_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.empty((2, 0), np.int64)
            for batch in batches:
                batch_counts = np.stack(
                    np.unique(
                        _unpack_links(batch["links"], link_type)[0], return_counts=True
                    ),
                    dtype=np.int64,
                )
                totals = sum_by_key(np.hstack([totals, batch_counts]))
            yield pa.RecordBatch.from_arrays(
                [*np.divmod(totals[0], b_vocab_size), totals[1]],
                ["a_id", "b_id", "count"],
            )

        partial_counts = summaries.select("links").mapInArrow(
            count_partition_links, "a_id bigint, b_id bigint, count bigint"
        )
        link_counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        return link_counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )

    def with_link_support(
        self, summaries: DataFrame, link_counts: DataFrame
    ) -> DataFrame:
        """Add a ``support`` struct: the row's ``n_links``, how many are flagged best (``n_best``), and ``count_sum``.

        ``link_counts`` is the output of ``count_links`` for these or any other rows. Links missing from it count as 0.
        ``summaries`` is not shuffled.
        """
        link_type = self.pair.link_type
        max_links = self.pair.possible_links()
        keyed_counts = link_counts.select(
            (F.col("a_id") * self.pair.b.size + F.col("b_id")).alias("link"),
            "is_best",
            "count",
        )
        lookup_table = keyed_counts.limit(max_links + 1).toArrow()
        if len(lookup_table) > max_links:
            raise ValueError("These counts do not stem from this pair of tokenizers.")
        lookup_bc = summaries.sparkSession.sparkContext.broadcast(
            lookup_table.combine_chunks()
        )

        @F.arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
        def compute_support(packed_links: pa.Array) -> pa.Array:
            links, offsets = _unpack_links(packed_links, link_type)
            indices = pc.index_in(links.astype(np.int64), lookup_bc.value["link"])
            values = (
                lookup_bc.value[name].take(indices).cast(pa.int64()).fill_null(0)
                for name in ("is_best", "count")
            )
            sums = (
                segment_sums(column.to_numpy(), offsets, np.int64) for column in values
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets), *sums], ["n_links", "n_best", "count_sum"]
            )

        return summaries.withColumn("support", compute_support("links"))


def _unpack_links(
    packed_links: pa.Array, link_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the links of all rows as a flat array, along with the row offsets into it."""
    buffers = packed_links.fill_null(b"").to_pylist()
    return (
        np.frombuffer(b"".join(buffers), link_type),
        sizes_to_offsets([len(buffer) for buffer in buffers]) // link_type.itemsize,
    )
