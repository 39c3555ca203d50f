"""Keyword indexing and search with Okapi BM25."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.columns import evaluate_once, isin_with_pushdown, sql_literal
from siftmill.functions.selection import (
    MATRIX_CELLS,
    NO_MATCH,
    Pairs,
    top_k_per_row,
    group_indices_by_value,
)
from siftmill.functions.stemming import stem_tokens
from siftmill.functions.text import term_frequencies, tokenize
from siftmill.operators.groups import collect_filter_values, look_up, top_n_per_group
from siftmill.operators.retrieval.sharding import SearchFn, find_top_matches
from siftmill.operators.retrieval.term_blocks import BLOCK_BITS, lookup_postings
from siftmill.runtime import (
    collect_arrow_if_small,
    broadcast_if_small,
    run_concurrently,
    materialize,
)

# BM25 parameters: term frequency saturation, length normalization, and the fraction of the mean IDF
# that replaces the negative IDF of very common terms.
BM25_K1 = 1.5
B = 0.75
COMMON_TERM_SHARE = 0.25

DENSE_TERM_RATIO = 16
MAX_LISTED_TERMS = 20_000
# Prune blocks by score upper bound only when each bound covers at least this many postings on average.
MIN_POSTINGS_PER_BOUND = 8
TIE_MARGIN = 2e-9

SEARCH_COLUMNS = ["query_id", "strategy", "depth"]
COLLECTION_STATS_SCHEMA = """
    strategy string, passage_count bigint, term_count bigint, posting_count bigint, token_count bigint,
    mean_idf double"""


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes a text column into search terms. An index and its queries must use the same analyzer."""

    stop_words: Sequence[str]
    stem: bool = False

    def __call__(self, text: Column) -> Column:
        tokens = tokenize(text, self.stop_words)
        return stem_tokens(tokens) if self.stem else tokens

    def settings(self) -> dict:
        """Return the settings persisted with an index so that queries are analyzed the same way."""
        return {"stop_words": list(self.stop_words), "stem": self.stem}


def with_postings(passages: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add each passage's ``chunk_length`` in terms and its ``postings`` array of (term, tf)."""
    analyzed_df = passages.withColumn(
        "terms", evaluate_once(analyzer(F.col("content")))
    )
    postings_df = analyzed_df.withColumns(
        {"chunk_length": F.size("terms"), "postings": term_frequencies(F.col("terms"))}
    )
    return postings_df.drop("terms")


def build_postings(passages: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each passage's ids and the columns added by ``with_postings``.

    Postings are partitioned by passage rather than by term to avoid skew: no single task has to hold
    the full posting list of a very common term.
    """
    return with_postings(
        passages.select("strategy", "chunk_id", "doc_id", "content"), analyzer
    ).drop("content")


def count_terms(postings: DataFrame) -> DataFrame:
    """Compute the document frequency (``df``) and token count (``tokens``) per strategy and term.

    Each passage is counted in exactly one row's ``passages``, so that column sums to the passage count.
    """
    return (
        postings.select("strategy", F.posexplode_outer("postings"))
        .groupBy("strategy", "col.term")
        .agg(
            F.count("pos").alias("df"),
            F.sum("col.tf").alias("tokens"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("passages"),
        )
    )


def _raw_idf() -> Column:
    return F.log((F.col("passage_count") - F.col("df") + 0.5) / (F.col("df") + 0.5))


def compute_collection_stats(doc_freq_histogram: DataFrame) -> DataFrame:
    """Compute per-strategy statistics matching ``COLLECTION_STATS_SCHEMA``.

    The input has ``terms``, ``tokens`` and ``passages`` counts per strategy and document frequency.
    """
    return (
        doc_freq_histogram.withColumn(
            "passage_count", F.sum("passages").over(Window.partitionBy("strategy"))
        )
        .groupBy("strategy", "passage_count")
        .agg(
            F.sum("terms").alias("term_count"),
            F.sum(F.col("terms") * F.col("df")).alias("posting_count"),
            F.coalesce(F.sum("tokens"), F.lit(0)).alias("token_count"),
            F.try_divide(F.sum(F.col("terms") * _raw_idf()), F.sum("terms")).alias(
                "mean_idf"
            ),
        )
    )


def term_weights(term_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the IDF of every indexed term, with its strategy's passage count and mean passage length."""
    raw_idf = _raw_idf()
    passage_count = F.col("passage_count")
    return (
        term_counts.where(F.col("df") > 0)
        .join(totals, "strategy")
        .select(
            "strategy",
            "term",
            "df",
            raw_idf.alias("raw_idf"),
            F.when(raw_idf < 0, COMMON_TERM_SHARE * F.col("mean_idf"))
            .otherwise(raw_idf)
            .alias("idf"),
            passage_count,
            (F.col("token_count") / passage_count).alias("mean_length"),
        )
    )


def compute_term_weights(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each strategy's term weights and collection statistics in a single pass over the postings."""
    term_counts = materialize(count_terms(postings))
    doc_freq_histogram = term_counts.groupBy("strategy", "df").agg(
        F.count("term").alias("terms"),
        F.sum("tokens").alias("tokens"),
        F.sum("passages").alias("passages"),
    )
    collection_stats = broadcast_if_small(compute_collection_stats(doc_freq_histogram))
    return term_weights(term_counts, collection_stats), collection_stats


def _saturated_tf[Numbers: (np.ndarray, Column)](
    tf: Numbers, length: Numbers, mean_length: Numbers | float
) -> Numbers:
    """Compute the BM25 saturated term frequency, which increases with ``tf`` and decreases with ``length``."""
    return tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - B + B * length / mean_length))


class _InvertedShard:
    """In-memory inverted index of one shard, with a precomputed saturated term frequency per posting.

    Scoring cost is proportional to the number of matches. Queries that contain a common term are scored
    in a dense matrix; the rest use sparse accumulation.
    """

    def __init__(self, passages: pa.Table, mean_length: float):
        postings = pc.list_flatten(passages["postings"]).combine_chunks()
        terms = postings.field("term").dictionary_encode()
        term_order = np.argsort(terms.indices.to_numpy())
        self.terms = terms.dictionary
        self.width = passages.num_rows
        self.holders = pc.list_parent_indices(passages["postings"]).to_numpy()[
            term_order
        ]
        tf = postings.field("tf").to_numpy()[term_order]
        lengths = passages["chunk_length"].to_numpy()[self.holders]
        self.impacts = _saturated_tf(tf, lengths, mean_length)
        self.counts = np.bincount(terms.indices.to_numpy())
        self.starts = np.cumsum(self.counts) - self.counts
        self.is_common = self.counts * DENSE_TERM_RATIO >= self.width

    def _postings(self, asked: Pairs) -> Pairs:
        """Expand (row, term, weight) entries into one (row, passage, partial score) entry per posting."""
        counts = self.counts[asked.columns]
        offsets = np.arange(counts.sum()) + np.repeat(
            self.starts[asked.columns] - np.cumsum(counts) + counts, counts
        )
        partial_scores = np.repeat(asked.scores, counts) * self.impacts[offsets]
        return Pairs(
            np.repeat(asked.rows, counts), self.holders[offsets], partial_scores
        )

    def _sum_sparse(self, asked: Pairs, depth: int) -> Pairs:
        rows, columns, partial_scores = self._postings(asked)
        flat_indices, inverse = np.unique(
            rows * self.width + columns, return_inverse=True
        )
        return Pairs(
            *np.divmod(flat_indices, self.width), np.bincount(inverse, partial_scores)
        ).best(depth)

    def _sum_dense(self, asked: Pairs, depth: int) -> Pairs:
        queries, rows = np.unique(asked.rows, return_inverse=True)
        asked, is_common = asked._replace(rows=rows), self.is_common[asked.columns]
        terms, term_indices = np.unique(asked.columns[is_common], return_inverse=True)
        weights = np.zeros((len(queries), len(terms)))
        impacts = np.zeros((len(terms), self.width))
        weights[rows[is_common], term_indices] = asked.scores[is_common]
        common_postings = self._postings(
            Pairs(np.arange(len(terms)), terms, np.ones(len(terms)))
        )
        impacts[common_postings.rows, common_postings.columns] = common_postings.scores
        scores = weights @ impacts
        rare_postings = self._postings(asked.where(~is_common))
        np.add.at(
            scores.reshape(-1),
            rare_postings.rows * self.width + rare_postings.columns,
            rare_postings.scores,
        )
        top_k = top_k_per_row(np.where(scores > 0, scores, NO_MATCH), depth)
        return top_k._replace(rows=queries[top_k.rows])

    def search(self, terms: pa.ChunkedArray, depth: int) -> Pairs:
        """Return the top ``depth`` passages for each query, given as a list of (term, weight)."""
        flat_terms = pc.list_flatten(terms).combine_chunks()
        term_ids = (
            pc.index_in(flat_terms.field("term"), self.terms).fill_null(-1).to_numpy()
        )
        rows = pc.list_parent_indices(terms).to_numpy()
        query_terms = Pairs(
            rows, term_ids, flat_terms.field("weight").to_numpy()
        ).where(term_ids >= 0)
        is_dense = (
            np.bincount(
                query_terms.rows, self.is_common[query_terms.columns], len(terms)
            )
            > 0
        )
        cell_counts = np.where(is_dense, self.width, 0) + np.bincount(
            query_terms.rows, self.counts[query_terms.columns], len(terms)
        )
        batch_ids = (np.cumsum(cell_counts) // MATRIX_CELLS).astype(int) * 2 + is_dense
        matches = Pairs.concatenate(
            (self._sum_dense if batch_id % 2 else self._sum_sparse)(
                query_terms.where(indices), depth
            )
            for batch_id, indices in group_indices_by_value(
                batch_ids[query_terms.rows]
            ).items()
        )
        return matches.where(matches.scores > 0)


def _make_shard_searcher(passages: pa.Table) -> SearchFn:
    get_index = cache(lambda mean_length: _InvertedShard(passages, mean_length))
    return lambda queries, depth: get_index(queries["mean_length"][0].as_py()).search(
        queries["terms"], depth
    )


def postings_of(postings: DataFrame, asked: DataFrame) -> DataFrame:
    """Filter postings to the query terms in ``asked``, dropping passages that contain none of them."""
    terms = asked.select("term").distinct()
    collected_terms = collect_arrow_if_small(terms, MAX_LISTED_TERMS)
    if collected_terms is None:
        passage_cols = [name for name in postings.columns if name != "postings"]
        matching_postings = postings.select(*passage_cols, F.inline("postings")).join(
            broadcast_if_small(terms), "term", "semi"
        )
        return matching_postings.groupBy(*passage_cols).agg(
            F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("postings")
        )
    # A SQL IN list is sent to the JVM in a single call and optimized into a hash set lookup.
    in_list = ", ".join(map(sql_literal, collected_terms["term"].to_pylist())) or "null"
    matching_postings = evaluate_once(
        F.expr(f"filter(postings, posting -> posting.term IN ({in_list}))")
    )
    return postings.withColumn("postings", matching_postings).where(
        F.size("postings") > 0
    )


def _rank_passages(weighted: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the top passages in ``postings`` per search. ``weighted`` has a row per query term with its ``weight``."""
    terms = F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("terms")
    return find_top_matches(
        weighted.groupBy(*SEARCH_COLUMNS, "mean_length").agg(terms),
        postings,
        _make_shard_searcher,
    )


def _should_prune_by_bounds(weighted: DataFrame) -> bool:
    """Check whether there are far fewer block bounds to sum than postings to read. False for large query batches."""
    block_count = F.least("df", F.ceil(F.col("passage_count") / (1 << BLOCK_BITS)))
    bound_counts = weighted.groupBy("strategy", "term", "df").agg(
        F.sum(block_count).alias("bounds")
    )
    return bool(
        bound_counts.agg(
            F.sum("df") >= MIN_POSTINGS_PER_BOUND * F.sum("bounds")
        ).first()[0]
    )


def promising_blocks(
    weighted: DataFrame, blocks: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return the candidate blocks that remain for each search after block-max pruning.

    Each search first scores the ``depth`` blocks with the highest upper bounds. Its lowest top-``depth`` score
    becomes the threshold: a block whose upper bound is below it cannot contain a better passage.
    """
    upper_bound = F.greatest("weight", F.lit(0.0)) * _saturated_tf(
        F.col("tf"), F.col("min_length"), F.col("mean_length")
    )
    by_term = blocks.join(broadcast_if_small(weighted), ["strategy", "term"]).groupBy(
        *SEARCH_COLUMNS, "block", "term"
    )
    by_block = by_term.agg(F.max(upper_bound).alias("bound")).groupBy(
        *SEARCH_COLUMNS, "block"
    )
    bounds = materialize(by_block.agg(F.sum("bound").alias("bound")).where("bound > 0"))
    top_blocks = top_n_per_group(
        bounds,
        SEARCH_COLUMNS,
        [F.desc("bound"), F.col("block")],
        weighted.agg(F.max("depth")).first()[0],
    )
    initial_hits = _rank_passages(
        weighted,
        lookup_postings(
            blocks, passages, top_blocks.where(F.col("rank") <= F.col("depth"))
        ),
    )
    thresholds = initial_hits.groupBy("query_id", "strategy").agg(
        F.max("rank").alias("depth"), F.min("score").alias("floor")
    )
    candidates = bounds.join(
        broadcast_if_small(materialize(thresholds)), SEARCH_COLUMNS, "left"
    )
    return candidates.where(
        F.col("floor").isNull() | (F.col("bound") >= F.col("floor") - TIE_MARGIN)
    )


@dataclass(frozen=True)
class KeywordIndex:
    """Postings, term weights and collection statistics for one or more strategies, each a separate collection.

    A persisted index also stores its postings sorted by term in ``blocks`` (see ``term_blocks``).
    """

    analyzer: Analyzer
    postings: DataFrame
    weights: DataFrame
    totals: DataFrame
    blocks: DataFrame | None = None

    @classmethod
    def build(cls, passages: DataFrame, analyzer: Analyzer) -> "KeywordIndex":
        """Build an index for the current run only. Use ``SearchStore`` to persist one across runs."""
        postings = materialize(build_postings(passages, analyzer))
        return cls(analyzer, postings, *compute_term_weights(postings))

    def inverted(self) -> DataFrame:
        """Return the inverted index, with one row per strategy, term and passage containing that term."""
        exploded_df = self.postings.select(
            "strategy", "chunk_id", "chunk_length", F.inline("postings")
        )
        return exploded_df.select("strategy", "term", "chunk_id", "tf", "chunk_length")

    def search(self, queries: DataFrame) -> DataFrame:
        """Rank the passages that score above 0 for queries of (query_id, strategy, depth, text).

        A batch with few distinct terms reads only those terms' blocks. A large batch, such as a full query log,
        scans the passages once instead.
        """
        terms = F.inline(term_frequencies(self.analyzer(F.col("text"))))
        query_terms = materialize(queries.select(*SEARCH_COLUMNS, terms))

        def weight_query_terms(weights: DataFrame) -> DataFrame:
            matched_terms = look_up(
                query_terms, weights, ["strategy", "term"], ["query_id"], "inner"
            )
            return matched_terms.withColumn("weight", F.col("tf") * F.col("idf")).drop(
                "tf"
            )

        if (
            self.blocks is None
            or (filter_values := collect_filter_values(query_terms, "term")) is None
        ):
            scan_postings = partial(
                postings_of, self.postings.drop("block", "slot"), query_terms
            )
            return _rank_passages(
                *run_concurrently(
                    query_terms.sparkSession,
                    lambda: weight_query_terms(self.weights),
                    scan_postings,
                )
            )
        is_query_term = isin_with_pushdown("term", filter_values)
        weighted = materialize(weight_query_terms(self.weights.where(is_query_term)))
        blocks = self.blocks.where(is_query_term)
        candidate_blocks = (
            promising_blocks(weighted, blocks, self.postings)
            if _should_prune_by_bounds(weighted)
            else blocks
        )
        return _rank_passages(
            weighted, lookup_postings(blocks, self.postings, candidate_blocks)
        )
