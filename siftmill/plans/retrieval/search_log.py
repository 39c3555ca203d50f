"""End-to-end search pipeline shared by the batch search and question answering jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.retrieval import queries, serving
from siftmill.operators.retrieval.chunking import DEFAULT_STRATEGY
from siftmill.operators.retrieval.cluster_index import ClusterIndex
from siftmill.operators.retrieval.fusion import DEFAULT_ALPHA
from siftmill.operators.retrieval.hit_lists import attach_hits, with_passage_content
from siftmill.operators.retrieval.language_models import ModelLoader
from siftmill.operators.retrieval.reranking import PairScorer
from siftmill.operators.retrieval.vector_search import nearest_passages
from siftmill.plans.retrieval.inputs import Collection, resolve_scorer
from siftmill.runtime import run_concurrently, materialize, create_local_df
from siftmill.sources.tables import SCHEMAS, read_table

SEARCH_OPTIONS = ("strategy", "search_mode", "top_k", "alpha")
HIT_FIELDS = (
    "rank",
    "search_mode",
    "chunk_id",
    "doc_id",
    "score",
    "content",
    "text_length",
)


@dataclass(frozen=True)
class SearchSettings:
    """Query source and retrieval options for the search pipeline.

    ``ask`` lists ad hoc queries to run instead of the search log. ``strategy``, ``search_mode``, ``top_k``
    and ``alpha`` are defaults that each search can override. ``cluster_index`` is an output folder of
    ``vector_search_approx`` and enables faster, approximate vector search. ``saved_reranker`` is an output
    folder of ``train_reranker``.
    """

    cluster_index: str | None = None
    ask: Sequence[str] = ()
    strategy: str = DEFAULT_STRATEGY
    search_mode: str = "hybrid"
    top_k: int = 10
    alpha: float = DEFAULT_ALPHA
    rewrite: bool = True
    rerank: bool = True
    overfetch_k: int = serving.OVERFETCH_K
    scorer: PairScorer | None = None
    saved_reranker: str | None = None
    rewrite_model: ModelLoader | None = None


def read_searches(
    spark: SparkSession, data: str, settings: SearchSettings
) -> DataFrame:
    """Return the ad hoc queries or the search log, with null options filled from ``settings``."""
    if settings.ask:
        records = [
            {"query_id": query_id, "asked_at": 0, "query_text": text}
            for query_id, text in enumerate(settings.ask, 1)
        ]
        searches = create_local_df(spark, records, SCHEMAS["search_log"]).drop(
            "embedding"
        )
    else:
        searches = read_table(spark, data, "search_log")
    return searches.fillna({name: getattr(settings, name) for name in SEARCH_OPTIONS})


def _prepare_searches(
    spark: SparkSession, data: str, collection: Collection, settings: SearchSettings
) -> DataFrame:
    rewritten_df = queries.rewrite(
        read_searches(spark, data, settings), settings.rewrite, settings.rewrite_model
    )
    embedded_df = collection.embed(
        rewritten_df.withColumn("text", queries.normalize_query(F.col("rewritten"))),
        "text",
        data,
    )
    return materialize(
        embedded_df.select(
            "query_id", "query_text", "text", "embedding", *SEARCH_OPTIONS
        )
    )


def serve_search_log(
    spark: SparkSession, data: str, collection: Collection, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked results and the non-blank searches with their hits, including passage text, attached."""
    passages = collection.passages(spark, data)
    searches, keyword_index = run_concurrently(
        spark,
        lambda: _prepare_searches(spark, data, collection, settings),
        lambda: collection.keywords(spark, data),
    )

    def search_by_vector(vector_queries: DataFrame) -> DataFrame:
        if settings.cluster_index:
            return ClusterIndex.load(spark, settings.cluster_index).search(
                vector_queries
            )
        return nearest_passages(
            vector_queries, passages, dimension=collection.dimension
        )

    stop_words = keyword_index.analyzer.stop_words
    scorer = (
        resolve_scorer(spark, stop_words, settings.scorer, settings.saved_reranker)
        if settings.rerank
        else None
    )
    results = materialize(
        serving.serve_searches(
            searches,
            passages,
            search_by_vector,
            keyword_index,
            scorer,
            settings.overfetch_k,
        )
    )
    queries_df = searches.select(
        "query_id", "strategy", "query_text", F.col("text").alias("searched_text")
    )
    return results, attach_hits(
        queries_df,
        with_passage_content(results, ["query_id"], passages),
        ["query_id"],
        HIT_FIELDS,
    )
