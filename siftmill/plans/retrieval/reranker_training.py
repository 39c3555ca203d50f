"""Job that trains a reranker on labeled questions and measures its improvement on held-out questions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, tie_key
from siftmill.operators.groups import top_n_per_group
from siftmill.operators.retrieval.chunking import STRATEGIES
from siftmill.operators.retrieval.evaluation import (
    build_queries,
    mean_aggregates,
    with_ranking_metrics,
)
from siftmill.operators.retrieval.fitted_reranker import (
    FEATURES,
    FittedReranker,
    build_training_lists,
    weighted_sum,
    with_features,
)
from siftmill.operators.retrieval.fusion import SEARCH_KEY, fuse_ranks
from siftmill.operators.retrieval.hit_lists import attach_hits
from siftmill.operators.retrieval.latent_encoder import SvdConfig
from siftmill.operators.retrieval.list_model import (
    ListwiseFitConfig,
    fit_listwise_weights,
)
from siftmill.operators.retrieval.pair_signals import PairSignals
from siftmill.operators.retrieval.queries import normalize_query
from siftmill.operators.retrieval.reranking import RERANK_LIMIT
from siftmill.operators.retrieval.serving import OVERFETCH_K
from siftmill.plans.retrieval.evaluation import paired_ranks, read_searchable_questions
from siftmill.plans.retrieval.inputs import Collection
from siftmill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_local_df,
)
from siftmill.sources.outputs import save
from siftmill.sources.reports import write_report
from siftmill.sources.tables import read_stop_words

FUSED, OVERLAP, FITTED = RANKERS = ("fused", "overlap", "fitted")
METRICS = ("recall_10", "mrr", "ndcg_10")


def _evaluate_held_out(
    candidates: DataFrame, queries: DataFrame, fold_weights: np.ndarray
) -> DataFrame:
    """Return each query's top passages and metrics per ranker, using weights trained without that query's labels."""
    query_weights = typed_literal(fold_weights.tolist(), "array<array<double>>")[
        F.col("fold")
    ]
    scores = {
        FUSED: F.lit(0.0),
        OVERLAP: F.col("inputs")[FEATURES.index("token_share")],
        FITTED: weighted_sum(F.col("inputs"), query_weights),
    }
    scored = (
        candidates.withColumns(scores)
        .withColumnRenamed("rank", "old_rank")
        .unpivot(
            [*SEARCH_KEY, "chunk_id", "doc_id", "old_rank"],
            list(RANKERS),
            "ranker",
            "score",
        )
    )
    keys = [*SEARCH_KEY, "ranker"]
    top_hits = top_n_per_group(
        scored, keys, [tie_key(F.col("score")).desc(), F.col("old_rank")], RERANK_LIMIT
    )
    queries_by_ranker = queries.withColumn("ranker", F.explode(F.lit(list(RANKERS))))
    metrics = with_ranking_metrics(
        attach_hits(queries_by_ranker, top_hits, keys, ["chunk_id", "doc_id"]), [10]
    )
    question_no = F.col("query_id").alias("question_no")
    chunk_ids = F.col("hits.chunk_id").alias("chunk_ids")
    return metrics.select(
        "ranker", "strategy", question_no, "fold", chunk_ids, *METRICS
    )


def compare_rankers(results: DataFrame) -> DataFrame:
    """Compute mean metrics per strategy and ranker, plus the NDCG gain over the fused baseline and its standard error.

    The standard error is computed from paired per-question differences. A gain below two standard errors may be noise.
    """
    baseline_ndcg = F.when(F.col("ranker") == FUSED, F.col("ndcg_10"))
    gain = F.col("ndcg_10") - F.max(baseline_ndcg).over(
        Window.partitionBy("strategy", "question_no")
    )
    return (
        results.withColumn("gain", gain)
        .groupBy("strategy", "ranker")
        .agg(
            F.count("*").alias("questions"),
            *mean_aggregates(METRICS),
            F.avg("gain").alias("ndcg_gain"),
            (F.stddev_samp("gain") / F.sqrt(F.count("*"))).alias("gain_error"),
        )
    )


def _weight_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    records = [
        {
            "input": feature,
            "weight": final_weight,
            "lowest_of_folds": min(fold_weights),
            "highest_of_folds": max(fold_weights),
        }
        for feature, (*fold_weights, final_weight) in zip(
            FEATURES, weights.T.tolist(), strict=True
        )
    ]
    return create_local_df(
        spark,
        records,
        "input string, weight double, lowest_of_folds double, highest_of_folds double",
    )


def train_reranker(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    strategies: Sequence[str] = STRATEGIES,
    overfetch_k: int = OVERFETCH_K,
    collection: Collection = Collection(),
    reduction: SvdConfig = SvdConfig(),
    fitting: ListwiseFitConfig = ListwiseFitConfig(),
) -> DataFrame:
    """Train a reranker on the labeled questions' hybrid search candidates, save it, and cross-validate it.

    Returns one row per question, strategy and ranker (fused baseline, word overlap and out-of-fold model).
    Questions with the same text share a fold. The saved model is trained on all folds, and search jobs can use
    ``output`` as their ``saved_reranker``. A ranker comparison and a report are also saved there. If no candidate is
    relevant, the model preserves the fused ranking.
    """
    output_dir = resolve_output_folder(spark, output)
    texts = collection.texts(spark, data, strategies)
    queries = build_queries(
        read_searchable_questions(spark, data, collection), strategies, overfetch_k
    )
    fold = fitting.fold_of(F.lower(normalize_query(F.col("text")))).alias("fold")
    queries_with_fold = queries.select(*SEARCH_KEY, "text", "relevant_doc_ids", fold)
    fused, signals = run_concurrently(
        spark,
        lambda: fuse_ranks(
            paired_ranks(queries, data, collection, strategies), overfetch_k
        ),
        lambda: PairSignals.fit(texts, read_stop_words(spark, data), reduction),
    )
    ranked = fused.select(*SEARCH_KEY, "chunk_id", "doc_id", "rank")
    candidates = materialize(
        with_features(ranked, queries_with_fold, SEARCH_KEY, texts, signals)
    )
    weights = fit_listwise_weights(
        build_training_lists(candidates, SEARCH_KEY), len(FEATURES), fitting
    )
    results, _ = run_concurrently(
        spark,
        lambda: save(
            _evaluate_held_out(candidates, queries_with_fold, weights[:-1]),
            f"{output_dir}/reranker_questions",
        ),
        lambda: FittedReranker(signals, weights[-1].tolist()).save(spark, output_dir),
    )
    comparison = save(
        compare_rankers(results), f"{output_dir}/reranker_comparison", "json"
    ).orderBy("strategy", "ranker")
    sections = {
        "Held-out questions": comparison,
        "Weights": _weight_table(spark, weights),
    }
    write_report(spark, f"{output_dir}/reranker_report.md", "Fitted reranker", sections)
    return results
