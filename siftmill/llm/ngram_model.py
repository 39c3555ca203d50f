"""A word n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained on a whole corpus.

An n-gram's key is its bit-packed word hashes, so its context is a bit shift and its suffix a bit mask of the key.
Each retained n-gram has one weight: its contribution to the log probability of its last word relative to backing off,
plus its own backoff weight as a context. A text's log probability is then a sum over its n-grams, which each model
shard can compute independently. Nothing that grows with the corpus is collected or broadcast. Counting and scoring
each run in sequential waves, and a wave's shuffle files are freed before the next, so only one set is on disk at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.llm import sorted_arrays as arrays
from siftmill.llm.joins import explode_block_ids, salted_join, split_by_key_bitmap
from siftmill.llm.minhash import find_repeated_texts
from siftmill.llm.sharing import Materializer, interim_store, settle
from siftmill.llm.texts import (
    TextBuffer,
    lookup_sorted,
    offsets_to_segment_ids,
    segment_sums,
    slice_batches,
)
from siftmill.runtime import materialize

BOUNDARY_TOKEN = 1
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point integers with this many units per nat, so their sums do not depend on summation order.
WEIGHT_SCALE = 1 << 12
TEXT_BYTES_PER_SHARD = 8 << 20
TEXT_BYTES_PER_PARTITION = 16 << 20
MODEL_ENTRIES_PER_SHARD = 1 << 18
TEXTS_PER_SHARD = 1 << 19
SUM_COLUMNS = ["weight", "predictions", "size"]


@dataclass(frozen=True)
class NgramConfig:
    """N-gram model settings. Words are hashed into 2^``word_bits`` buckets.

    All n-grams are counted and contribute to the discounts and context totals. Those seen fewer than ``min_count``
    times are then pruned and their mass goes to the backoff, so that a text cannot inflate its own probability.
    Keys are bucketed modulo ``head_entries`` (ideally a prime), and the most frequent n-gram per bucket is broadcast.
    The rest are looked up in their shards, which does not affect scores. Neither does ``waves``: more waves use less
    disk at the cost of more passes over the texts.
    """

    order: int = 2
    word_bits: int = 20
    min_count: int = 5
    head_entries: int = 500_009
    waves: int = 2

    def __post_init__(self):
        if self.order < 2 or self.order * self.word_bits > 63:
            raise ValueError(
                "The order must be at least 2, and its words must fit in 63 bits."
            )

    def ngrams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of the highest-order n-gram ending at each predicted token, and per-text offsets into the keys.

        Each text is padded with ``order`` - 1 boundary tokens on both sides; the trailing ones are predicted too.
        """
        texts = TextBuffer(pc.ascii_lower(column))
        padding = self.order - 1
        words = texts.words()
        offsets = words.bounds + padding * np.arange(len(words.bounds))
        tokens = np.full(offsets[-1] + padding, BOUNDARY_TOKEN)
        word_ids = (
            arrays.fast_mod(
                texts.hashes(words), (1 << self.word_bits) - BOUNDARY_TOKEN - 1
            )
            + BOUNDARY_TOKEN
            + 1
        )
        tokens[
            np.arange(len(word_ids))
            + padding * (offsets_to_segment_ids(words.bounds) + 1)
        ] = word_ids
        shifted = (tokens[start : start + offsets[-1]] for start in range(self.order))
        return (
            reduce(
                lambda keys, next_tokens: keys << self.word_bits | next_tokens, shifted
            ),
            offsets,
        )

    def mask(self, length: int) -> int:
        """Return the bit mask that selects the last ``length`` words of a key."""
        return (1 << length * self.word_bits) - 1


@dataclass(frozen=True)
class NgramModel:
    """N-gram keys and weights, split into a broadcast hash table (``head``) and a sharded ``tail``.

    ``tail`` has ``shards`` rows of sorted arrays. ``floor`` is the log probability of an unknown word after an unknown
    context. ``revisions`` holds the ``text_key`` of each text excluded from training as a near-duplicate of another.
    """

    settings: NgramConfig
    floor: float
    head: Broadcast
    tail: DataFrame
    shards: int
    revisions: DataFrame


class CorpusSize(NamedTuple):
    """Corpus statistics used only to choose shard counts. Compute once and reuse across calls on the same documents."""

    texts: int
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "CorpusSize":
        return cls(
            *documents.agg(
                F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
            ).first()
        )


def text_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1).alias(
        "key"
    )


def _deduplicate_texts(
    texts: DataFrame, duplicates: DataFrame, store: Materializer
) -> DataFrame:
    """Drop exact and near-duplicates of each ``text``. Only candidate duplicates are shuffled."""
    candidates, unique_texts = split_by_key_bitmap(texts, duplicates, "key")
    deduplicated = store(
        candidates.distinct().join(duplicates.where("is_revision"), "key", "anti")
    )
    return unique_texts.unionByName(deduplicated).select("text")


def _count_highest_order(
    documents: DataFrame, settings: NgramConfig, num_shards: int, wave: int
) -> DataFrame:
    """Count the highest-order n-grams whose context belongs to ``wave``, as sorted arrays."""

    def filter_to_wave(keys: np.ndarray) -> arrays.Entries:
        return keys.compress(
            arrays.fast_mod(keys >> settings.word_bits, settings.waves) == wave
        )[None]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.concat_into_blocks(
            filter_to_wave(settings.ngrams(batch["text"])[0])
            for batch in slice_batches(batches)
        ):
            yield arrays.partition_entries(
                np.stack(np.unique(block, return_counts=True)), num_shards
            )

    return arrays.merge_shards(
        documents.select("text").mapInArrow(count_ngrams, arrays.PARTS_SCHEMA),
        num_shards,
    )


def _count_lower_order(
    higher_order: DataFrame, order: int, settings: NgramConfig, num_shards: int
) -> DataFrame:
    """Derive sorted arrays of (seen, total, count) for the n-grams of ``order`` words from the next higher order.

    ``count`` is the continuation count: the number of distinct words that precede the n-gram. ``total`` is the sum of
    the counts of the n-grams that have it as their context.
    """

    def to_lower_order(entries: arrays.Entries) -> Iterator[arrays.Entries]:
        keys = entries[0]
        frequencies = entries[1]
        counts = entries[-1]
        suffixes = arrays.sum_by_key(
            np.stack(
                [keys & settings.mask(order), frequencies, np.ones_like(frequencies)]
            )
        )
        yield np.insert(suffixes, 2, 0, axis=0)
        yield np.insert(
            arrays.sum_by_key(np.stack([keys >> settings.word_bits, counts])),
            [1, 2],
            0,
            axis=0,
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower_order = (
            part
            for entries in arrays.read_parts(batches, num_shards)
            for part in to_lower_order(entries)
        )
        return arrays.combine_and_partition(lower_order, num_shards)

    return arrays.merge_shards(
        higher_order.mapInArrow(count_ngrams, arrays.PARTS_SCHEMA), num_shards
    )


def _compute_counts_of_counts(level: DataFrame, num_shards: int) -> list[int]:
    """Return the number of n-grams with counts 1, 2, 3 and 4, followed by the sum of all counts."""
    column_names = ["once", "twice", "thrice", "four_times", "total"]

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *_, counts in arrays.read_parts(batches, num_shards):
            values = [
                *np.bincount(np.minimum(counts, 5), minlength=6)[1:5],
                counts.sum(),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value]) for value in values], column_names
            )

    histograms = level.mapInArrow(
        compute_histograms, ", ".join(f"{name} bigint" for name in column_names)
    )
    return [value or 0 for value in histograms.groupBy().sum().first()]


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the counts of counts, or use defaults if data is too sparse."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_in_waves(
    texts: DataFrame, settings: NgramConfig, num_shards: int, store: Materializer
) -> tuple[DataFrame, list[int], DataFrame]:
    """Return the retained highest-order n-grams, the counts of counts, and the counts of the next lower order.

    All three are additive across waves.
    """
    retained = []
    counts_of_counts = []
    lower_order = []
    for wave in range(settings.waves):
        with interim_store(texts.sparkSession) as wave_store:
            counts = wave_store(_count_highest_order(texts, settings, num_shards, wave))
            retained.append(
                store(
                    arrays.entries_to_rows(
                        counts, num_shards, ["seen"], settings.min_count
                    )
                )
            )
            counts_of_counts.append(_compute_counts_of_counts(counts, num_shards))
            lower_order.append(
                store(
                    _count_lower_order(counts, settings.order - 1, settings, num_shards)
                )
            )
    ngrams = reduce(DataFrame.union, retained).withColumns(
        {"total": F.lit(0), "count": F.col("seen")}
    )
    return (
        ngrams,
        np.sum(counts_of_counts, axis=0).tolist(),
        arrays.merge_shards(reduce(DataFrame.union, lower_order), num_shards),
    )


def _apply_discounts(ngrams: DataFrame, counts_of_counts: list[int]) -> DataFrame:
    discount = F.lit(list(estimate_discounts(*counts_of_counts[:4])))[
        (F.least("count", F.lit(3)) - 1).cast("int")
    ]
    return ngrams.select(
        "key", "seen", "total", (F.col("count") - discount).alias("mass")
    )


def _build_discounted_levels(
    texts: DataFrame, settings: NgramConfig, num_shards: int, store: Materializer
) -> tuple[list[DataFrame], int]:
    """Return (key, seen, total, mass) of the retained n-grams per order, unigrams first, and the total unigram count."""
    ngrams, counts_of_counts, counts = _count_in_waves(
        texts, settings, num_shards, store
    )
    levels = [_apply_discounts(ngrams, counts_of_counts)]
    for order in range(settings.order - 1, 0, -1):
        level = store(counts)
        counts_of_counts = _compute_counts_of_counts(level, num_shards)
        counts = _count_lower_order(level, order - 1, settings, num_shards)
        levels.insert(
            0,
            _apply_discounts(
                arrays.entries_to_rows(
                    level, num_shards, ["seen", "total", "count"], settings.min_count
                ),
                counts_of_counts,
            ),
        )
    return levels, counts_of_counts[-1]


def _weights(
    levels: list[DataFrame],
    unigram_total: int,
    settings: NgramConfig,
    store: Materializer,
) -> tuple[DataFrame, float]:
    """Return (key, seen, weight) for all retained n-grams, and the model's floor log probability."""
    unknown_prob = (
        1 - (levels[0].agg(F.sum("mass")).first()[0] or 0) / max(unigram_total, 1)
    ) / settings.mask(1)
    context = F.shiftright("key", settings.word_bits).alias("context")
    weighted_levels, lower_order = [], None
    for order, level in enumerate(levels, 1):
        if order < settings.order:
            retained_mass = (
                levels[order]
                .groupBy(context)
                .agg(F.sum("mass").alias("kept"))
                .withColumnRenamed("context", "key")
            )
            backoff = 1 - F.coalesce(F.try_divide("kept", "total"), F.lit(0.0))
            level = level.join(retained_mass, "key", "left").withColumn(
                "backoff", backoff
            )
        else:
            level = level.withColumn("backoff", F.lit(1.0))
        if lower_order is None:
            level = level.withColumns(
                {
                    "context_total": F.lit(unigram_total),
                    "backed_off": F.lit(unknown_prob),
                }
            )
        else:
            # An n-gram's frequency bounds how many retained n-grams extend it, so the salted joins can identify hot keys.
            with_size = lower_order.withColumn(
                "size", F.floor(F.col("seen") / settings.min_count)
            )
            contexts = with_size.select("key", "size", "total", "backoff").toDF(
                "context", "size", "context_total", "passed"
            )
            suffixes = with_size.select("key", "size", "chance").toDF(
                "suffix", "size", "suffix_chance"
            )
            level = level.select(
                "*",
                context,
                F.col("key").bitwiseAND(settings.mask(order - 1)).alias("suffix"),
            )
            level = salted_join(
                salted_join(level, contexts, "context", "key").drop("size"),
                suffixes,
                "suffix",
                "key",
            )
            level = level.withColumn(
                "backed_off", F.col("passed") * F.col("suffix_chance")
            )
        prob = F.col("mass") / F.col("context_total") + F.col("backed_off")
        weight = F.round(
            F.log(prob / F.col("backed_off") * F.col("backoff")) * WEIGHT_SCALE
        ).cast("bigint")
        level = level.select(
            "key",
            "seen",
            "total",
            "backoff",
            prob.alias("chance"),
            weight.alias("weight"),
        )
        lower_order = store(level) if order < settings.order else level
        weighted_levels.append(lower_order.select("key", "seen", "weight"))
    return reduce(DataFrame.unionByName, weighted_levels), math.log(unknown_prob)


def _batch_to_entries(batch: pa.RecordBatch | pa.Table) -> arrays.Entries:
    return np.stack([column.to_numpy() for column in batch.columns])


def _partition_into_shards(df: DataFrame, num_shards: int) -> DataFrame:
    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return arrays.combine_and_partition(map(_batch_to_entries, batches), num_shards)

    return df.mapInArrow(partition_batches, arrays.PARTS_SCHEMA)


def fit_ngram_model(
    documents: DataFrame,
    settings: NgramConfig = NgramConfig(),
    corpus_size: CorpusSize | None = None,
) -> NgramModel:
    """Fit the model on the full ``text`` of every document. Null texts are treated as empty.

    A text and all its exact and near-duplicates count once, however many there are, so that they cannot inflate each
    other's probability. A near-duplicate (revision) shares about half or more of its five-word shingles with the text.

    Words are split on ASCII whitespace, and A-Z is lowercased. Empty input gives the uniform model.
    """
    spark = documents.sparkSession
    texts = documents.select(text_key(), F.coalesce("text", F.lit("")).alias("text"))
    wave_bytes = (corpus_size or CorpusSize.of(documents)).text_bytes // settings.waves
    with interim_store(spark) as store:
        duplicates = settle(find_repeated_texts(texts, store))
    with interim_store(spark) as store:
        num_shards = arrays.choose_num_shards(
            documents, wave_bytes, TEXT_BYTES_PER_SHARD
        )
        levels = _build_discounted_levels(
            _deduplicate_texts(texts, duplicates, store), settings, num_shards, store
        )
        entries, floor = _weights(*levels, settings, store)
        bucket_rank = F.row_number().over(
            Window.partitionBy(F.col("key") % settings.head_entries).orderBy(
                F.desc("seen"), "key"
            )
        )
        flagged = store(
            entries.select("key", "weight", (bucket_rank == 1).alias("in_head"))
        )
        head_df, tail_df = (
            flagged.where(F.col("in_head") == in_head).drop("in_head")
            for in_head in (True, False)
        )
        head = np.zeros((settings.head_entries, 2), np.int64)
        head_entries = _batch_to_entries(head_df.toArrow())
        head[head_entries[0] % settings.head_entries] = head_entries.T
        num_shards = arrays.choose_num_shards(
            documents, tail_df.count(), MODEL_ENTRIES_PER_SHARD
        )
        tail = settle(
            arrays.merge_shards(_partition_into_shards(tail_df, num_shards), num_shards)
        )
    revisions = duplicates.where("is_revision").select("key")
    return NgramModel(
        settings, floor, spark.sparkContext.broadcast(head), tail, num_shards, revisions
    )


def _look_up_head(
    column: pa.Array, settings: NgramConfig, head: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram order, yield the keys, per-text offsets, a mask of hits in ``head``, and weights (0 on a miss)."""
    highest_order_keys, offsets = settings.ngrams(column)
    for order in range(1, settings.order + 1):
        keys = highest_order_keys & settings.mask(order)
        stored_keys, weights = head.take(arrays.fast_mod(keys, len(head)), axis=0).T
        in_head = stored_keys == keys
        yield keys, offsets, in_head, weights * in_head


def _aggregate_text_scores(
    texts: DataFrame, model: NgramModel, corpus_size: CorpusSize
) -> DataFrame:
    """Aggregate (key, text) rows into ``SUM_COLUMNS`` per key: total weight, number of predictions and number of rows.

    Each task sums the weights found in the broadcast head. Misses are sent to their tail shards as (n-gram key, text
    key) lookups, in the same shuffle as the task's partial sums. Each shard's lookups are salted, so the work per task
    stays bounded however small the model is relative to the corpus.
    """
    settings = model.settings
    head = model.head
    num_shards = model.shards
    num_salts = math.ceil(
        max(corpus_size.text_bytes / TEXT_BYTES_PER_PARTITION, 1) / num_shards
    )
    num_text_shards = arrays.choose_num_shards(
        texts, corpus_size.texts, TEXTS_PER_SHARD
    )

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = []

        def score_head_and_get_misses(
            batch: pa.RecordBatch,
        ) -> Iterator[arrays.Entries]:
            text_keys = batch["key"].to_numpy()
            head_results = list(_look_up_head(batch["text"], settings, head.value))
            offsets = head_results[0][1]
            weights = segment_sums(
                sum(weights for *_, weights in head_results), offsets, np.int64
            )
            partial_sums.append(
                np.stack(
                    [text_keys, weights, np.diff(offsets), np.ones_like(text_keys)]
                )
            )
            text_key_per_ngram = np.repeat(text_keys, np.diff(offsets))
            return (
                np.stack([keys, text_key_per_ngram]).compress(~in_head, axis=1)
                for keys, _, in_head, _ in head_results
            )

        for block in arrays.concat_into_blocks(
            part
            for batch in slice_batches(batches)
            for part in score_head_and_get_misses(batch)
        ):
            yield arrays.partition_entries(block, num_shards)
        yield from arrays.combine_and_partition(partial_sums, num_shards)

    def resolve_lookups(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        tail_entries = next(
            arrays.read_parts(shard.to_batches(), num_shards),
            np.empty((2, 0), np.int64),
        )

        def to_partial_sums(entries: arrays.Entries) -> arrays.Entries:
            if len(entries) > len(SUM_COLUMNS):
                return entries
            positions, found = lookup_sorted(tail_entries[0], entries[0])
            return np.pad(
                np.stack([entries[1, found], tail_entries[1, positions[found]]]),
                [(0, len(SUM_COLUMNS) - 1), (0, 0)],
            )

        sums = map(to_partial_sums, arrays.read_parts(lookups.to_batches(), num_shards))
        return pa.Table.from_batches(
            arrays.combine_and_partition(sums, num_text_shards),
            arrays.PARTS_ARROW_SCHEMA,
        )

    lookups = texts.mapInArrow(build_lookups, arrays.PARTS_SCHEMA)
    # A retried task may split its blocks differently, so derive the salt from the partition rather than the block.
    sides = (
        (lookups, F.spark_partition_id() % num_salts),
        (model.tail, explode_block_ids(F.lit(num_salts))),
    )
    task_id = F.col("shard") * num_salts + F.col("lane")
    grouped_lookups, grouped_tail = (
        side.withColumn("lane", salt)
        .withColumn("task", task_id)
        .repartitionById(num_shards * num_salts, "task")
        .groupBy("task")
        for side, salt in sides
    )
    sums = arrays.merge_shards(
        grouped_lookups.cogroup(grouped_tail).applyInArrow(
            resolve_lookups, arrays.PARTS_SCHEMA
        ),
        num_text_shards,
    )
    return arrays.entries_to_rows(sums, num_text_shards, SUM_COLUMNS)


def compute_perplexities(
    documents: DataFrame,
    model: NgramModel,
    passthrough: Column,
    corpus_size: CorpusSize | None = None,
) -> DataFrame:
    """Return the fields of the ``passthrough`` struct and the ``perplexity`` of the full ``text`` for each document.

    Only ``passthrough`` is shuffled, not the texts. The perplexity is null for a text that is null or has no
    words.
    """
    texts = documents.select(text_key(), "text")
    num_waves = model.settings.waves
    wave_size = CorpusSize(
        *(total // num_waves for total in corpus_size or CorpusSize.of(documents))
    )
    sums = [
        settle(
            _aggregate_text_scores(
                texts.where(F.col("key") % num_waves == wave), model, wave_size
            )
        )
        for wave in range(num_waves)
    ]
    keyed_documents = documents.select(passthrough.alias("carried"), text_key())
    mean_log_prob = model.floor + F.col("weight") / F.col("predictions") / WEIGHT_SCALE
    perplexity = F.when(
        F.col("predictions") >= model.settings.order * F.col("size"),
        F.exp(-mean_log_prob),
    )
    scored = salted_join(
        materialize(keyed_documents), reduce(DataFrame.union, sums), "key", "carried"
    )
    return scored.select("carried.*", perplexity.alias("perplexity"))
