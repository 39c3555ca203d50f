"""Query preprocessing and passage ranking jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal
from siftmill.functions.text import build_excerpt, has_text
from siftmill.operators.retrieval import queries
from siftmill.operators.retrieval.chunking import DEFAULT_STRATEGY
from siftmill.operators.retrieval.cluster_index import ClusterIndex, ClusteringConfig
from siftmill.operators.retrieval.evaluation import build_queries
from siftmill.operators.retrieval.fusion import DEFAULT_ALPHA, fuse_ranks, combine_ranks
from siftmill.operators.retrieval.hit_lists import explode_hits
from siftmill.operators.retrieval.index_audit import (
    RecallTarget,
    sample_audit_queries,
    tune_probes,
    with_exact_cutoffs,
)
from siftmill.operators.retrieval.language_models import ModelLoader
from siftmill.operators.retrieval.reranking import RERANK_LIMIT, PairScorer, rerank
from siftmill.operators.retrieval.search_store import count_by_strategy
from siftmill.operators.retrieval.serving import OVERFETCH_FACTOR
from siftmill.operators.retrieval.vector_search import (
    nearest_passages_by_doc_type,
    nearest_passages,
)
from siftmill.plans.retrieval.inputs import Collection, resolve_scorer
from siftmill.plans.retrieval.search_log import (
    SearchSettings,
    read_searches,
    serve_search_log,
)
from siftmill.runtime import broadcast_if_small, run_concurrently, resolve_output_folder
from siftmill.sources.outputs import OutputTable, save
from siftmill.sources.tables import read_stop_words, read_table

VECTOR_TOP_K = 20
KEYWORD_TOP_K = 50


def _queries_for_all_strategies(
    spark: SparkSession, data: str, depth: int
) -> DataFrame:
    strategies = sorted(count_by_strategy(read_table(spark, data, "passages")))
    return build_queries(read_table(spark, data, "eval_questions"), strategies, depth)


def _rename_to_question_no(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("query_id", "question_no")


def keyword_search(
    spark: SparkSession, data: str, *, top_k: int = KEYWORD_TOP_K, stem: bool = False
) -> DataFrame:
    """Rank passages by BM25 for each evaluation question and chunking strategy."""
    index, questions = run_concurrently(
        spark,
        lambda: Collection().keywords(spark, data, stem=stem),
        lambda: _queries_for_all_strategies(spark, data, top_k),
    )
    return _rename_to_question_no(index.search(questions))


def keyword_search_stemmed(
    spark: SparkSession, data: str, *, top_k: int = KEYWORD_TOP_K
) -> DataFrame:
    """Rank passages by BM25 with stemming, so that 'normalized' also matches 'normalization'."""
    return keyword_search(spark, data, top_k=top_k, stem=True)


def vector_search(
    spark: SparkSession, data: str, *, top_k: int = VECTOR_TOP_K
) -> DataFrame:
    """Run exact nearest-neighbor search for each evaluation question and chunking strategy."""
    questions = _queries_for_all_strategies(spark, data, top_k)
    return _rename_to_question_no(
        nearest_passages(questions, read_table(spark, data, "passages"))
    )


def vector_search_filtered(spark: SparkSession, data: str) -> DataFrame:
    """Run vector search for logged queries with a document type filter, applying their similarity thresholds."""
    search_log = read_table(spark, data, "search_log").fillna(
        {"strategy": DEFAULT_STRATEGY, "top_k": VECTOR_TOP_K}
    )
    searches = search_log.where(F.col("doc_type").isNotNull()).withColumnRenamed(
        "top_k", "depth"
    )
    return nearest_passages_by_doc_type(
        searches, read_table(spark, data, "passages")
    ).drop("strategy")


def vector_search_approx(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    top_k: int = 10,
    clustering: ClusteringConfig = ClusteringConfig(),
    goal: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Build and save an approximate nearest-neighbor index, then query it for every logged search.

    Each strategy's probe count is increased until its recall meets ``goal``, measured against exact search on a sample
    of the log. The measured recall and search cost are saved with the index.
    """
    passages = read_table(spark, data, "passages")
    folder = resolve_output_folder(spark, output)
    search_log = read_table(spark, data, "search_log").fillna(
        {"strategy": DEFAULT_STRATEGY}
    )
    searches = search_log.select(
        "query_id", "strategy", "embedding", F.lit(top_k).alias("depth")
    )
    index, ground_truth = run_concurrently(
        spark,
        lambda: ClusterIndex.build(passages, folder, clustering),
        lambda: with_exact_cutoffs(sample_audit_queries(searches, goal), passages),
    )
    index, _ = tune_probes(index, ground_truth, goal.min_recall)
    return index.search(searches).select(
        "query_id", "chunk_id", "rank", "doc_id", "score"
    )


def audit_vector_index(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    top_k: int = 10,
    min_recall: float = RecallTarget.min_recall,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Measure the approximate index's recall against exact search for each evaluation question.

    Loads the index that ``vector_search_approx`` saved in ``output``, or builds one there. A strategy below
    ``min_recall`` gets a higher probe count, which also applies to later searches. ``scored`` is the number of exact
    cosine similarities computed for a query.
    """
    passages = read_table(spark, data, "passages")
    folder = resolve_output_folder(spark, output)

    def load_or_build_index() -> ClusterIndex:
        index_exists = ClusterIndex.exists(spark, folder)
        return (
            ClusterIndex.load(spark, folder)
            if index_exists
            else ClusterIndex.build(passages, folder, clustering)
        )

    index, ground_truth = run_concurrently(
        spark,
        load_or_build_index,
        lambda: with_exact_cutoffs(
            _queries_for_all_strategies(spark, data, top_k), passages
        ),
    )
    index, query_metrics = tune_probes(index, ground_truth, min_recall)
    audit = typed_literal(
        index.manifest.audits, "map<string, struct<recall double, scored_share double>>"
    )[F.col("strategy")]
    return _rename_to_question_no(query_metrics).select(
        *(
            "question_no",
            "strategy",
            "passages",
            "expected",
            "cutoff",
            "found_ids",
            "matched",
            "recall",
            "scored",
        ),
        audit["recall"].alias("strategy_recall"),
        audit["scored_share"].alias("scored_share"),
    )


def hybrid_search(
    spark: SparkSession,
    data: str,
    *,
    top_k: int = VECTOR_TOP_K,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Fuse each evaluation question's vector and keyword rankings; ``alpha`` is the vector ranking's weight."""
    questions = _queries_for_all_strategies(spark, data, OVERFETCH_FACTOR * top_k)
    semantic_hits, keyword_hits = run_concurrently(
        spark,
        lambda: nearest_passages(questions, read_table(spark, data, "passages")),
        lambda: Collection().keywords(spark, data).search(questions),
    )
    return _rename_to_question_no(
        fuse_ranks(combine_ranks(semantic_hits, keyword_hits), top_k, alpha)
    ).select(
        "question_no",
        "strategy",
        "rank",
        "chunk_id",
        "doc_id",
        "semantic_rank",
        "keyword_rank",
        "score",
    )


def normalize_queries(spark: SparkSession, data: str) -> DataFrame:
    """Normalize logged queries, flag blank ones as rejected and derive the rewrite cache key."""
    text = F.col("query_text")
    return read_table(spark, data, "search_log").select(
        "query_id",
        has_text(text).alias("accepted"),
        queries.normalize_query(text).alias("normalized"),
        queries.is_truncated(text).alias("truncated"),
        queries.normalized_cache_key(text).alias("cache_key"),
    )


def rewrite_queries(
    spark: SparkSession,
    data: str,
    *,
    rewrite: bool = True,
    model: ModelLoader | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Rewrite logged queries, reusing cached rewrites and falling back to the original text on failure.

    If given, ``model`` is called instead of using the recorded responses. ``cache`` is a ``rewrite_cache_merge`` output
    folder that seeds the cache. If ``rewrite`` is False, queries pass through and are flagged as skipped.
    """
    cache_entries = (
        OutputTable(spark, f"{cache}/rewrite_cache").read() if cache else None
    )
    rewritten_df = queries.rewrite(
        read_table(spark, data, "search_log"), rewrite, model, cache_entries
    )
    flag_columns = ["from_cache", "rewrite_failed"] + (
        [] if rewrite else ["rewrite_skipped"]
    )
    return rewritten_df.select("query_id", "rewritten", *flag_columns)


def rewrite_cache_merge(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    size: int = queries.CACHE_SIZE,
) -> DataFrame:
    """Merge the log's successful rewrites into the stored cache, evicting the least recently written entries."""
    cache = OutputTable(spark, f"{resolve_output_folder(spark, output)}/rewrite_cache")
    return queries.merge_into_cache(cache, read_table(spark, data, "search_log"), size)


def rewrite_cache_stats(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    size: int = queries.CACHE_SIZE,
    clear: bool = False,
) -> DataFrame:
    """Report daily cache utilization for the logged rewrites, starting from an empty cache.

    Also saves the size, limit and utilization of the cache that ``rewrite_cache_merge`` stored in ``output`` to the
    same folder. ``clear`` empties that cache first, so later lookups are cache misses.
    """
    folder = resolve_output_folder(spark, output)
    cache = OutputTable(spark, f"{folder}/rewrite_cache")
    if clear and cache.exists():
        cache.write(cache.read().limit(0))
    cache_entries = cache.read() if cache.exists() else spark.range(0)
    save(
        cache_entries.agg(*queries.cache_usage_columns(F.count("*"), size)),
        f"{folder}/rewrite_cache_state",
        "json",
    )
    return queries.daily_cache_usage(read_table(spark, data, "search_log"), size)


def rerank_hits(
    spark: SparkSession,
    data: str,
    *,
    top_k: int = RERANK_LIMIT,
    scorer: PairScorer | None = None,
    saved_reranker: str | None = None,
) -> DataFrame:
    """Rerank each logged answer's passages against its question and keep the best ``top_k``."""
    scorer = resolve_scorer(spark, read_stop_words(spark, data), scorer, saved_reranker)
    questions = read_table(spark, data, "eval_questions")
    prepared_queries = questions.select(
        "question_no", scorer.prepare(F.col("question")).alias("query")
    )
    answers = read_table(spark, data, "answer_log").join(
        broadcast_if_small(prepared_queries), "question_no", "left"
    )
    candidates = explode_hits(answers, ["answer_id", "strategy", "query"])
    top_hits = rerank(
        candidates, ["answer_id"], Collection().texts(spark, data), scorer, top_k
    )
    return top_hits.select(
        "answer_id", "rank", "old_rank", "chunk_id", "score", "reranked"
    )


def passage_excerpts(
    spark: SparkSession, data: str, *, max_length: int = 1000
) -> DataFrame:
    """Truncate each passage for display, at a sentence or word boundary where possible."""
    excerpt = build_excerpt(F.col("content"), max_length)
    return read_table(spark, data, "passages").select(
        "strategy", "chunk_id", F.inline(F.array(excerpt))
    )


def search_batch(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    collection: Collection = Collection(),
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Process the full search log: rewrite, route by mode and strategy, fuse, rerank and save as JSON.

    Blank queries are written to ``rejected_searches``.
    """
    folder = resolve_output_folder(spark, output)
    results, searches = serve_search_log(spark, data, collection, settings)
    rejected_df = read_searches(spark, data, settings).where(
        ~has_text(F.col("query_text"))
    )
    run_concurrently(
        spark,
        lambda: save(searches, f"{folder}/search_results", "json"),
        lambda: save(
            rejected_df.select("query_id", "asked_at", "query_text"),
            f"{folder}/rejected_searches",
            "json",
        ),
    )
    return results.drop("strategy")
