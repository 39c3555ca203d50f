"""Serve a batch of search requests, each with its own strategy, search mode and options."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when
from siftmill.operators.groups import apply_bloom_filter
from siftmill.operators.retrieval.fusion import SEARCH_KEY, fuse_ranks, combine_ranks
from siftmill.operators.retrieval.keyword_search import KeywordIndex
from siftmill.operators.retrieval.reranking import PairScorer, rerank
from siftmill.operators.retrieval.search_store import count_by_strategy
from siftmill.runtime import run_concurrently, materialize

OVERFETCH_K = 50
OVERFETCH_FACTOR = 3
MAX_DEPTH = 2**31 - 1

RESULT_COLUMNS = (*SEARCH_KEY, "rank", "search_mode", "chunk_id", "doc_id", "score")


def _resolve_mode_and_depth(
    searches: DataFrame, indexed_strategies: list[str], hybrid_depth: Column
) -> DataFrame:
    """Resolve each search's mode and depth. Strategies without a keyword index fall back to semantic search."""
    mode = F.col("search_mode")
    resolved_mode = case_when(
        [
            (~F.col("strategy").isin(indexed_strategies), "semantic"),
            (mode.isin("keyword", "semantic"), mode),
        ],
        "hybrid",
    )
    depth = F.when(mode == "hybrid", hybrid_depth).otherwise(F.col("top_k"))
    return searches.withColumn("search_mode", resolved_mode).withColumn("depth", depth)


def serve_searches(
    searches: DataFrame,
    passages: DataFrame,
    vector_search: Callable[[DataFrame], DataFrame],
    keyword_index: KeywordIndex,
    scorer: PairScorer | None,
    overfetch_k: int = OVERFETCH_K,
) -> DataFrame:
    """Return ranked results for searches of (query_id, text, embedding, strategy, search_mode, top_k, alpha).

    Keyword and semantic searches return their top_k. All others are hybrid: they fuse ``overfetch_k``
    passages from each retriever and return the top ten after reranking with ``scorer``. Without a scorer,
    they fuse 3 * top_k passages and return top_k. ``vector_search`` and ``keyword_index`` are each queried
    once for all modes. ``searches`` is read several times, so materialize it if it is expensive to compute.
    """
    indexed_strategies = list(count_by_strategy(keyword_index.totals))
    no_rerank_depth = F.least(
        F.greatest("top_k", F.lit(0)).cast("bigint") * OVERFETCH_FACTOR,
        F.lit(MAX_DEPTH),
    )
    routed = _resolve_mode_and_depth(
        searches, indexed_strategies, F.lit(overfetch_k) if scorer else no_rerank_depth
    )
    mode = F.col("search_mode")
    semantic_hits, keyword_hits = run_concurrently(
        searches.sparkSession,
        lambda: materialize(vector_search(routed.where(mode != "keyword"))),
        lambda: materialize(keyword_index.search(routed.where(mode != "semantic"))),
    )
    single_mode = routed.where(mode != "hybrid").withColumn(
        "query_id", F.col("query_id").cast("bigint")
    )
    single_mode_results = apply_bloom_filter(
        semantic_hits.unionByName(keyword_hits), single_mode, SEARCH_KEY
    ).join(single_mode, list(SEARCH_KEY))
    query = scorer.prepare(F.col("text")) if scorer else F.col("text")
    hybrid = routed.where(mode == "hybrid").select(
        *SEARCH_KEY, mode, "alpha", "top_k", query.alias("query")
    )
    candidates = combine_ranks(semantic_hits, keyword_hits).join(
        hybrid, list(SEARCH_KEY)
    )
    if scorer:
        hybrid_results = rerank(
            materialize(fuse_ranks(candidates, overfetch_k, F.col("alpha"))),
            SEARCH_KEY,
            passages,
            scorer,
        )
    else:
        hybrid_results = fuse_ranks(candidates, MAX_DEPTH, F.col("alpha")).where(
            F.col("rank") <= F.col("top_k")
        )
    return single_mode_results.select(*RESULT_COLUMNS).unionByName(
        hybrid_results.select(*RESULT_COLUMNS)
    )
