"""Rule-based quality filters: count heuristics for short and repetitive texts, and per-language perplexity bounds.

N-gram perplexity far above a language's typical value indicates noise; far below it, boilerplate or looping text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.llm.joins import salted_join
from siftmill.llm.ngram_model import (
    CorpusSize,
    NgramModel,
    compute_perplexities,
    text_key,
)
from siftmill.llm.texts import (
    UTF8_START_MASK,
    NON_WHITESPACE_MASK,
    TextBuffer,
    build_byte_mask,
    repeated_ngram_mask,
    segment_sums,
    iter_text_slices,
)
from siftmill.runtime import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_BOUND_COLUMNS = ("min_perplexity", "max_perplexity")
SYMBOL_MASK = build_byte_mask(b"#*$%&|<>")
REPEAT_NGRAM_SIZE = 3
# Medians are computed over 1% perplexity bins, which limits each language to a few thousand rows.
BINS_PER_NAT = 100


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the count heuristics and the width of the perplexity bounds.

    The bounds lie ``deviations`` median absolute deviations (MAD) of log perplexity on either side of the language's
    median, with the MAD floored at ``min_deviation`` nats. Unlike fixed percentiles, this rejects nothing in a
    language whose texts are all similar. The median and MAD are shrunk towards the corpus-wide values, which carry
    the weight of ``pooled_texts`` texts. As a result, a language of any size has bounds, and a handful of texts cannot
    determine their own.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 7.0
    min_deviation: float = 0.125
    pooled_texts: float = 1.0


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_text_stats(column: pa.Array) -> pa.StructArray:
    buffer = TextBuffer(column)
    words = buffer.words()
    counts = [
        np.diff(words.bounds),
        buffer.count(buffer.where(NON_WHITESPACE_MASK) & buffer.where(UTF8_START_MASK)),
        buffer.count(buffer.where(SYMBOL_MASK)),
        np.array([_count_duplicate_lines(text) for text in buffer.parts], np.int64),
        segment_sums(
            repeated_ngram_mask(buffer.hashes(words), words.bounds, REPEAT_NGRAM_SIZE),
            words.bounds,
            np.int64,
        ),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _compute_perplexity_stats(
    scored_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Return the row count (``size``) and log perplexity ``median`` and ``deviation`` per ``language`` (null for the
    whole corpus). The last two cover only ``texts``: distinct texts that pass the count checks and are not revisions.
    """
    perplexity_bin = F.when(
        ~F.col("base_failed"),
        F.round(F.log("perplexity") * BINS_PER_NAT) / BINS_PER_NAT,
    ).alias("step")
    key_counts_df = scored_df.groupBy("language", perplexity_bin, "key").count()
    key_counts_df = key_counts_df.join(
        revisions_df.withColumn("revises", F.lit(True)), "key", "left"
    )
    count_aggs = (
        F.count_if(F.isnotnull("step") & F.isnull("revises")).alias("texts"),
        F.sum("count").alias("size"),
    )
    histogram_df = key_counts_df.groupingSets(
        [("language", "step"), ("step",)], "language", "step"
    ).agg(*count_aggs)
    with_median_df = histogram_df.withColumn(
        "median",
        F.percentile("step", 0.5, F.col("texts")).over(Window.partitionBy("language")),
    )
    deviation = F.percentile(
        F.abs(F.col("step") - F.col("median")), 0.5, F.col("texts")
    ).alias("deviation")
    return with_median_df.groupBy("language", "median").agg(
        deviation, *(F.sum(name).alias(name) for name in ("texts", "size"))
    )


def _compute_perplexity_bounds(
    scored_df: DataFrame, revisions_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return one row per language with its ``size`` and ``PERPLEXITY_BOUND_COLUMNS``."""
    stats_df = materialize(_compute_perplexity_stats(scored_df, revisions_df))
    pooled_stats = stats_df.where(F.isnull("language")).first()

    def shrink_to_pooled(name: str) -> Column:
        pooled_value = F.lit(pooled_stats and pooled_stats[name]).cast("double")
        weighted_value = F.coalesce(F.col(name) * F.col("texts"), F.lit(0.0))
        return F.try_divide(
            weighted_value + rules.pooled_texts * pooled_value,
            F.col("texts") + rules.pooled_texts,
        )

    half_width = rules.deviations * F.greatest(
        shrink_to_pooled("deviation"), F.lit(rules.min_deviation)
    )
    bound_cols = (
        F.exp(shrink_to_pooled("median") + sign * half_width).alias(name)
        for sign, name in zip((-1, 1), PERPLEXITY_BOUND_COLUMNS, strict=True)
    )
    return stats_df.where(F.isnotnull("language")).select(
        "language", "size", *bound_cols
    )


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel,
    rules: QualityRules = QualityRules(),
    size: CorpusSize | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, perplexity and its bounds for each document.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    #*$%&|<>, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in
    trigrams that occur more than once in the text. Too few words or too many repeated words set ``base_failed``.
    Any other document is kept if its perplexity under ``model`` is within the inclusive bounds for its ``lang``.

    Null and empty texts have no words and fail. Texts are never truncated. A null ``lang`` is treated as a separate
    language. Duplicate rows each get a result, but a text and its revisions count only once towards the bounds. Null
    ids are preserved. Other columns are ignored. Empty input gives empty output.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_text_stats(texts[text_slice])
                    for text_slice in iter_text_slices(texts)
                ]
            )

    passthrough = F.struct(
        "doc_id",
        F.struct("lang").alias("language"),
        text_key(),
        compute_counts("text").alias("counts"),
    )
    n_words = F.col("counts.n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    scored_df = materialize(
        compute_perplexities(documents, model, passthrough, size).withColumn(
            "base_failed", base_failed
        )
    )
    in_bounds = F.coalesce(
        F.col("perplexity").between(F.col("min_perplexity"), F.col("max_perplexity")),
        F.lit(True),
    )
    return salted_join(
        scored_df,
        materialize(_compute_perplexity_bounds(scored_df, model.revisions, rules)),
        "language",
        "doc_id",
    ).select(
        *("doc_id", "counts.*", "base_failed"),
        (~F.col("base_failed") & in_bounds).alias("kept"),
        *("perplexity", *PERPLEXITY_BOUND_COLUMNS),
    )
