"""Pack documents into training windows that each hold the same mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996): in each pass a queue is
credited its share of one window, sends the whole packets that its deficit covers, and carries the remainder forward.
The pass in which a packet is sent has a closed form, so each task can compute the exact schedule for its own documents.
The resulting turns (the tokens one document sends in one pass) are then sorted within pass ranges (the ``stretch``
column) and concatenated. Deficits therefore carry across windows and partitions with no sequential step, and no
per-source state is held, so the number of sources is unbounded.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal
from siftmill.functions.selection import group_indices_by_value
from siftmill.llm.sharing import settle, broadcast_by_value
from siftmill.llm.sorted_arrays import sum_by_key
from siftmill.llm.texts import (
    segments_to_binary,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
    iter_text_slices,
)
from siftmill.llm.vocabulary import Vocabulary
from siftmill.operators.groups import add_up, with_running_totals
from siftmill.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    shuffle_partition_count,
)

STRETCH_TOKENS = 1 << 18
PHASE_STEPS = 1 << 30
SHARE_TOLERANCE = 1e-9

# A document's schedule: its token span in its queue, and that queue's packet length, quantum, phase and first pass.
SCHEDULE_COLUMNS = ("first", "size", "packet", "quantum", "phase", "from_pass")
TURN_SCHEMA = "doc_id bigint, source string, start bigint, token bigint, doc_tokens bigint, pass bigint, ids binary"
PIECE_SCHEMA = """
    doc_id bigint, source string, start bigint, length bigint, ids binary,
    doc_tokens bigint, sequence_id bigint, offset bigint"""


def _expand_ranges(
    lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every (i, value) pair with value from ``lower[i]`` to ``upper[i]`` inclusive, as two arrays."""
    offsets = sizes_to_offsets(upper - lower + 1)
    index = offsets_to_segment_ids(offsets)
    return index, np.arange(offsets[-1]) + (lower - offsets[:-1])[index]


def _compute_turns(documents: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return (document index, start, length, pass) for each turn, computed from the documents' ``SCHEDULE_COLUMNS``.

    A queue starts with a deficit of 1 - ``phase`` packets, so that equally sized queues do not all send in one pass.
    """
    first_token, size, packet_size, quantum, phase, from_pass = (
        documents[name].to_numpy() for name in SCHEDULE_COLUMNS
    )
    doc_index, packet_index = _expand_ranges(
        first_token // packet_size, (first_token + size - 1) // packet_size
    )
    passes = from_pass[doc_index] + (
        (packet_index + phase[doc_index]) * (packet_size / quantum)[doc_index]
    ).astype(np.int64)
    turn_starts = np.flatnonzero(
        np.diff(doc_index, prepend=-1) | np.diff(passes, prepend=-1)
    )
    doc_index = doc_index[turn_starts]
    start = np.maximum(
        packet_index[turn_starts] * packet_size[doc_index] - first_token[doc_index], 0
    )
    offsets = sizes_to_offsets(size)
    return (
        doc_index,
        start,
        np.diff(offsets[doc_index] + start, append=offsets[-1]),
        passes[turn_starts],
    )


def _split_into_windows(
    pass_range: pa.Table, window: int, token_dtype: np.dtype
) -> pa.Table:
    """Convert the turns of one pass range to ``PIECE_SCHEMA`` rows.

    Turns are split at window boundaries, and adjacent turns of the same document are merged.
    """
    turns = pass_range.sort_by(
        [(name, "ascending") for name in ("pass", "source", "token")]
    ).combine_chunks()
    chunks = turns["ids"].to_pylist()
    offsets = turns["before"][0].as_py() + sizes_to_offsets(
        [len(chunk) // token_dtype.itemsize for chunk in chunks]
    )
    source_ids = (
        turns["source"].chunk(0).dictionary_encode(null_encoding="encode").indices
    )
    start = turns["start"].to_numpy()
    starts_piece = (start == 0) | (np.diff(source_ids.to_numpy(), prepend=-1) != 0)
    piece_starts = np.union1d(
        offsets[:-1][starts_piece],
        np.arange(-(-offsets[0] // window) * window, offsets[-1], window),
    )
    turn_index = np.searchsorted(offsets, piece_starts, side="right") - 1
    piece_offsets = np.append(piece_starts, offsets[-1])
    ids = segments_to_binary(
        np.frombuffer(b"".join(chunks), token_dtype).astype("<u4"),
        piece_offsets - offsets[0],
    )
    columns = {
        name: turns[name].take(turn_index)
        for name in ("doc_id", "source", "doc_tokens")
    }
    columns |= {
        "start": start[turn_index] + piece_starts - offsets[turn_index],
        "length": np.diff(piece_offsets),
        "ids": ids,
    }
    return pa.table(
        columns
        | {"sequence_id": piece_starts // window, "offset": piece_starts % window}
    )


def _build_token_queues(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, seed: int
) -> DataFrame:
    """Tokenize the documents in hash order, partitioned into hash-range buckets (``lane``).

    ``ahead`` is the number of tokens that precede a document within its bucket and source.
    """
    num_buckets = shuffle_partition_count(documents)
    vocabulary_broadcast = broadcast_by_value(documents.sparkSession, vocabulary)
    token_dtype = _token_storage_dtype(vocabulary, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = Counter()
        for batch in slice_batches(batches):
            ids = [
                np.append(vocabulary_broadcast.value.encode(text), end_id).astype(
                    token_dtype
                )
                for text in batch["text"].to_pylist()
            ]
            sizes = [len(tokens) for tokens in ids]
            queue_offsets = []
            for bucket, source, size in zip(
                batch["lane"].to_pylist(), batch["source"].to_pylist(), sizes
            ):
                queue_offsets.append(running_totals[bucket, source])
                running_totals[bucket, source] += size
            columns = {name: batch[name] for name in ("doc_id", "source", "lane")}
            tokens = segments_to_binary(np.concatenate(ids), sizes_to_offsets(sizes))
            yield pa.RecordBatch.from_pydict(
                columns | {"ahead": queue_offsets, "size": sizes, "ids": tokens}
            )

    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    return (
        documents.select(F.col("doc_id").cast("bigint"), "source", text)
        .withColumn(
            "order",
            F.shiftrightunsigned(
                F.xxhash64("doc_id", "source", "text", F.lit(seed)), 1
            ),
        )
        .withColumn(
            "lane",
            F.shiftright(F.shiftright("order", 32) * num_buckets, 31).cast("int"),
        )
        .repartitionById(num_buckets, "lane")
        .sortWithinPartitions("order")
        .mapInArrow(
            tokenize,
            "doc_id long, source string, lane int, ahead long, size long, ids binary",
        )
    )


def _token_storage_dtype(vocabulary: Vocabulary, end_id: int) -> np.dtype:
    return np.min_scalar_type(max(vocabulary.size - 1, end_id))


def _schedule_documents(
    queued: DataFrame,
    mixture: Mapping[str, float],
    window: int,
    min_turn: int,
    seed: int,
) -> DataFrame:
    """Add ``SCHEDULE_COLUMNS`` to the documents. Each queue is split into equal packets of at least ``min_turn`` tokens."""
    queue = F.struct("source").alias("queue")
    source = F.col("queue.source")
    total = F.col("total_tokens")
    bucket_totals = materialize(
        queued.groupBy(queue, "lane").agg(F.sum("size").alias("tokens"))
    )
    source_totals = bucket_totals.groupBy(
        F.when(source.isin(list(mixture)), source)
    ).sum("tokens")
    tokens_by_source = dict(
        collect_bounded(source_totals, len(mixture) + 1, "named sources")
    )
    unlisted_tokens = tokens_by_source.pop(None, 0)
    remaining_share = 1 - sum(mixture.values())
    unlisted_first_pass = 0
    if remaining_share < SHARE_TOLERANCE:
        end_passes = (
            (tokens + 2 * min_turn) / (mixture[name] * window)
            for name, tokens in tokens_by_source.items()
        )
        remaining_share = 1.0
        unlisted_first_pass = math.ceil(max(end_passes, default=0))
    target_share = typed_literal(dict(mixture), "map<string, double>")[source]
    queues = with_running_totals(
        bucket_totals, ["queue"], F.col("lane"), ["tokens"]
    ).select(
        *("queue", "lane"),
        (F.col("running_tokens") - F.col("tokens")).alias("earlier"),
        F.ceil(total / F.greatest(F.floor(total / min_turn), F.lit(1))).alias("packet"),
        (
            window
            * F.coalesce(
                target_share, remaining_share * total / max(unlisted_tokens, 1)
            )
        ).alias("quantum"),
        (
            (F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(PHASE_STEPS)) + 0.5)
            / PHASE_STEPS
        ).alias("phase"),
        F.when(target_share.isNull(), unlisted_first_pass)
        .otherwise(0)
        .alias("from_pass"),
    )
    joined = queued.select("*", queue).join(
        broadcast_if_small(materialize(queues)), ["queue", "lane"]
    )
    return joined.withColumn("first", F.col("earlier") + F.col("ahead")).select(
        "doc_id", "source", "ids", *SCHEDULE_COLUMNS
    )


def _compute_pass_range_offsets(
    scheduled: DataFrame, passes_per_range: int
) -> DataFrame:
    """Return (stretch, before): the total number of tokens sent by all queues before each pass range starts."""

    def count_tokens_per_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in group_indices_by_value(
                batch["size"].to_numpy().cumsum() // STRETCH_TOKENS
            ).values():
                *_, length, passes = _compute_turns(batch.take(row_indices))
                sums = sum_by_key(np.stack([passes // passes_per_range, length]))
                yield pa.RecordBatch.from_arrays(list(sums), ["stretch", "tokens"])

    partial_counts = scheduled.select(*SCHEDULE_COLUMNS).mapInArrow(
        count_tokens_per_range, "stretch bigint, tokens bigint"
    )
    running_totals = with_running_totals(
        add_up(partial_counts, ["stretch"]), [], F.col("stretch"), ["tokens"]
    )
    return materialize(
        running_totals.select(
            "stretch", (F.col("running_tokens") - F.col("tokens")).alias("before")
        )
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    min_turn: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces that fill windows without gaps.

    Each piece has ``doc_id`` and ``source``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` as little-endian uint32 values, and its ``sequence_id`` and ``offset``. Only the last sequence can be
    shorter than ``window``. The result depends on the rows and ``seed``, not on the input partitioning.

    ``mixture`` maps sources to their target share of each window. Unlisted sources split the remainder in proportion
    to their size, so by default each window matches the corpus distribution; if there is no remainder, they come after
    the listed sources. When a source is exhausted, its share is redistributed proportionally: no tokens are dropped or
    repeated. A source sends once it has been credited ``min_turn`` tokens, so it is never more than one turn off its
    target, and many small sources do not fragment the windows.

    A null or empty text yields only ``end_id``, and texts are never truncated. A null source is a separate source.
    Duplicate rows are each packed, a null ``doc_id`` is passed through, and other columns are ignored. Empty input
    gives an empty result.
    """
    mixture = mixture or {}
    if (
        any(share <= 0 for share in mixture.values())
        or sum(mixture.values()) > 1 + SHARE_TOLERANCE
        or min_turn < 1
    ):
        raise ValueError(
            "The shares of a mixture must be positive and add up to at most 1, and a turn has a token."
        )
    token_dtype = _token_storage_dtype(vocabulary, end_id)
    passes_per_range = math.ceil(STRETCH_TOKENS / window)
    scheduled = _schedule_documents(
        settle(_build_token_queues(documents, vocabulary, end_id, seed)),
        mixture,
        window,
        min_turn,
        seed,
    )

    def split_into_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in iter_text_slices(input_batch["ids"])
        ):
            doc_index, start, length, passes = _compute_turns(batch)
            ids = segments_to_binary(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), token_dtype),
                sizes_to_offsets(length),
            )
            columns = {
                name: batch[name].take(doc_index) for name in ("doc_id", "source")
            }
            columns |= {
                "start": start,
                "token": batch["first"].to_numpy()[doc_index] + start,
            }
            columns |= {
                "doc_tokens": batch["size"].take(doc_index),
                "pass": passes,
                "ids": ids,
            }
            yield pa.RecordBatch.from_pydict(columns)

    def build_pieces(pass_range: pa.Table) -> pa.Table:
        return _split_into_windows(pass_range, window, token_dtype)

    turns = scheduled.mapInArrow(split_into_turns, TURN_SCHEMA).withColumn(
        "stretch", F.expr(f"pass div {passes_per_range}")
    )
    range_offsets = broadcast_if_small(
        _compute_pass_range_offsets(scheduled, passes_per_range)
    )
    num_partitions = shuffle_partition_count(documents)
    assigned_turns = turns.join(range_offsets, "stretch").withColumn(
        "task", (F.col("stretch") % num_partitions).cast("int")
    )
    return (
        assigned_turns.repartitionById(num_partitions, "task")
        .groupBy("task", "stretch")
        .applyInArrow(build_pieces, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and the pieces' ``offsets``.

    ``ids`` has the same binary format as in the pieces. A short sequence is padded to ``window`` with ``pad_id``,
    unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    chunks = F.concat(
        "pieces.ids",
        F.array(
            F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
        ),
    )
    ids = F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        n_tokens,
        F.col("pieces.offset").alias("offsets"),
    )
