"""Query-passage similarity features for a ranking model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import (
    let_bind,
    evaluate_once,
    coalesce_array,
    safe_divide,
    total,
)
from siftmill.functions.stemming import stem, stem_tokens
from siftmill.functions.text import tokenize
from siftmill.operators.retrieval.keyword_search import BM25_K1, B
from siftmill.operators.retrieval.latent_encoder import LatentEncoder, SvdConfig
from siftmill.runtime import run_concurrently, materialize
from siftmill.sources.files import read_json, write_json
from siftmill.sources.outputs import load, save

SIGNALS = ("token_share", "stem_share", "bm25_share", "cosine", "log_length")
WEIGHTED_STEMS_SCHEMA = "terms array<string>, counts array<int>, idf array<float>"


def _compute_weighted_stems(
    token_lists: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> pa.Array:
    """Return a ``WEIGHTED_STEMS_SCHEMA`` struct per token list. Out-of-vocabulary stems get the last ``idf`` value."""
    tokens = pc.list_flatten(token_lists).dictionary_encode()
    stems = pa.array(
        map(stem, tokens.dictionary.to_pylist()), pa.string()
    ).dictionary_encode()
    num_stems = max(len(stems.dictionary), 1)
    flat_ids = (
        pc.list_parent_indices(token_lists).to_numpy() * num_stems
        + stems.indices.take(tokens.indices).to_numpy()
    )
    flat_ids, counts = np.unique(flat_ids, return_counts=True)
    row_ids, stem_ids = np.divmod(flat_ids, num_stems)
    stem_idf = idf[pc.index_in(stems.dictionary, vocabulary).fill_null(-1).to_numpy()]
    offsets = pa.array(
        np.searchsorted(row_ids, np.arange(len(token_lists) + 1)), pa.int32()
    )
    columns = (
        stems.dictionary.take(stem_ids),
        counts.astype(np.int32),
        stem_idf[stem_ids].astype(np.float32),
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "counts", "idf"])


@dataclass(frozen=True)
class PairSignals:
    """Feature extractor fitted on a corpus: its most frequent stems with their passage ``count``, and a text encoder."""

    common: pa.Table
    passages: int
    mean_length: float
    latent: LatentEncoder

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        stop_words: Sequence[str],
        svd_config: SvdConfig = SvdConfig(),
    ) -> "PairSignals":
        """Fit on the full ``content`` of all passages, without using queries or relevance judgments.

        ``svd_config.max_terms`` also caps the stem vocabulary. Other stems get the IDF of the rarest vocabulary stem.
        """

        def count_stems() -> tuple[pa.Table, int, float]:
            tokenized = passages.select(
                evaluate_once(tokenize(F.col("content"), stop_words)).alias("tokens")
            )
            distinct_stems = F.array_distinct(stem_tokens(F.col("tokens"))).alias(
                "stems"
            )
            stemmed = materialize(
                tokenized.select(F.size("tokens").alias("length"), distinct_stems)
            )
            passage_count, mean_length = stemmed.agg(
                F.count("*"), F.avg("length")
            ).first()
            doc_freqs = (
                stemmed.select(F.explode("stems").alias("stem")).groupBy("stem").count()
            )
            top_stems = doc_freqs.orderBy(F.desc("count"), "stem").limit(
                svd_config.max_terms
            )
            return top_stems.toArrow(), passage_count, mean_length or 1.0

        corpus_stats, latent_encoder = run_concurrently(
            passages.sparkSession,
            count_stems,
            lambda: LatentEncoder.fit(passages, stop_words, svd_config),
        )
        return cls(*corpus_stats, latent_encoder)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.latent.save(spark, folder)
        save(spark.createDataFrame(self.common), f"{folder}/common_stems")
        write_json(
            spark,
            f"{folder}/corpus.json",
            {"passages": self.passages, "mean_length": self.mean_length},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PairSignals":
        top_stems = load(spark, f"{folder}/common_stems").toArrow()
        corpus_stats = read_json(spark, f"{folder}/corpus.json")
        return cls(top_stems, **corpus_stats, latent=LatentEncoder.load(spark, folder))

    def preparer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a function that preprocesses a text column for ``between``, so expensive work runs once per text."""
        doc_freqs = self.common["count"].to_numpy()
        doc_freqs = np.append(doc_freqs, doc_freqs.min(initial=self.passages))
        idf = np.log((self.passages + 1) / (doc_freqs + 0.5))
        vocabulary_broadcast = spark.sparkContext.broadcast(
            (self.common["stem"].combine_chunks(), idf)
        )
        encoder = self.latent.encoder(spark)

        @F.arrow_udf(WEIGHTED_STEMS_SCHEMA)
        def weighted_stems_udf(token_lists: pa.Array) -> pa.Array:
            return _compute_weighted_stems(token_lists, *vocabulary_broadcast.value)

        def prepare(text: Column) -> Column:
            tokens = tokenize(text, self.latent.stop_words)
            distinct_tokens = F.array_distinct(tokens).alias("tokens")
            return F.struct(
                distinct_tokens,
                weighted_stems_udf(tokens).alias("stems"),
                encoder(text).alias("vector"),
            )

        return prepare

    def between(self, query: Column, passage: Column) -> Column:
        """Compute the ``SIGNALS`` of a prepared pair, or null if the query has no tokens. Null passages count as empty.

        The features are the fraction of query tokens in the passage, the IDF-weighted fraction of query stems in it,
        BM25 over those stems normalized by its upper bound, embedding cosine similarity, and ln(1 + passage tokens).
        """
        query_stems = query["stems"]
        passage_stems = passage["stems"]
        passage_length = total(coalesce_array(passage_stems["counts"]))

        def get_term_frequency(term: Column) -> Column:
            return F.coalesce(
                F.get(
                    passage_stems["counts"],
                    F.array_position(passage_stems["terms"], term).cast("int") - 1,
                ),
                F.lit(0),
            )

        def compute_signals(pair_stats: Column) -> Column:
            def idf_weighted_mean(tf_transform: Callable[[Column], Column]) -> Column:
                term_scores = F.zip_with(
                    pair_stats["counts"],
                    query_stems["idf"],
                    lambda tf, idf: idf * tf_transform(tf),
                )
                return safe_divide(total(term_scores), total(query_stems["idf"]))

            length_norm = BM25_K1 * (
                1 - B + B * pair_stats["length"] / self.mean_length
            )
            shared_tokens = F.array_intersect(
                coalesce_array(passage["tokens"]), query["tokens"]
            )
            products = F.zip_with(
                query["vector"], passage["vector"], lambda x, y: x.cast("double") * y
            )
            return F.array(
                safe_divide(F.size(shared_tokens), F.size(query["tokens"])),
                idf_weighted_mean(F.signum),
                idf_weighted_mean(lambda tf: tf / (tf + length_norm)),
                total(coalesce_array(products)),
                F.log1p(pair_stats["length"]),
            )

        pair_stats = F.struct(
            F.transform(query_stems["terms"], get_term_frequency).alias("counts"),
            passage_length.alias("length"),
        )
        return F.when(
            F.size(query["tokens"]) > 0, let_bind(pair_stats, compute_signals)
        )
