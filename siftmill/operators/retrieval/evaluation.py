"""Evaluate rankings against relevance judgments, and compare strategies and settings by their mean metrics."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.columns import (
    let_bind,
    typed_literal,
    coalesce_array,
    safe_divide,
    tie_key,
)
from siftmill.functions.text import has_text
from siftmill.functions.vectors import vector_validation_error
from siftmill.operators.retrieval.chunking import STRATEGIES
from siftmill.operators.retrieval.hit_lists import attach_hits, with_passage_content
from siftmill.runtime import materialize, create_local_df

CUTOFFS = (5, 10, 20)
RANKING_METRICS = (
    "mrr",
    *(f"{name}_{k}" for name in ("recall", "precision", "ndcg") for k in CUTOFFS),
)
REPORTED_METRICS = (
    "recall_5",
    "recall_10",
    "recall_20",
    "mrr",
    "ndcg_10",
    "topic_coverage",
)
SELECTION_METRICS = ("recall_10", "mrr", "ndcg_10", "topic_coverage")


def question_error(dimension: int) -> Column:
    """Return the validation error that prevents searching a question, or null if it is valid."""
    embedding_error = F.concat(
        F.lit("faulty embedding: "),
        vector_validation_error(F.col("embedding"), dimension),
    )
    return F.when(~has_text(F.col("question")), "blank question").otherwise(
        embedding_error
    )


def build_queries(
    questions: DataFrame, strategies: Sequence[str], depth: int
) -> DataFrame:
    """Build one query per question and strategy, preserving the question's columns."""
    return questions.withColumns(
        {
            "query_id": F.col("question_no"),
            "text": F.col("question"),
            "depth": F.lit(depth),
        }
    ).withColumn(
        "strategy",
        F.explode(typed_literal(list(dict.fromkeys(strategies)), "array<string>")),
    )


def with_ranking_metrics(
    searches: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Add retrieved_docs, mrr, and recall, precision and NDCG at each cutoff, from hits and relevant_doc_ids.

    Documents are ranked by their first hit. All metrics are row-local, so no shuffle is needed.
    """
    ranking = F.col("_ranking")
    relevant = F.col("_relevant")
    ranks = F.col("_places")
    discounts = (1 / math.log2(i + 2) for i in range(max(cutoffs)))
    ideal_dcg = typed_literal(list(accumulate(discounts, initial=0.0)), "array<double>")
    metrics = {
        "retrieved_docs": F.size(ranking),
        "mrr": safe_divide(F.lit(1), F.get(ranks, 0)),
    }

    def metrics_at_k(k: int) -> dict[str, Column]:
        top_k_ranks = F.filter(ranks, lambda rank: rank <= k)
        dcg = F.aggregate(
            top_k_ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )
        return {
            f"recall_{k}": safe_divide(F.size(top_k_ranks), F.size(relevant)),
            f"precision_{k}": safe_divide(
                F.size(top_k_ranks), F.least(F.size(ranking), F.lit(k))
            ),
            f"ndcg_{k}": F.least(
                safe_divide(dcg, ideal_dcg[F.least(F.size(relevant), F.lit(k))]),
                F.lit(1.0),
            ),
        }

    for k in cutoffs:
        metrics |= metrics_at_k(k)
    relevant_ranks = F.transform(
        ranking, lambda doc, index: F.when(F.array_contains(relevant, doc), index + 1)
    )
    return (
        searches.withColumns(
            {
                "_ranking": coalesce_array(
                    F.array_distinct(F.filter("hits.doc_id", lambda doc: doc != ""))
                ),
                "_relevant": coalesce_array(
                    F.array_distinct(F.array_compact("relevant_doc_ids"))
                ),
            }
        )
        .withColumn("_places", F.array_compact(relevant_ranks))
        .withColumns(metrics)
        .drop("_ranking", "_relevant", "_places")
    )


def with_topic_coverage(searches: DataFrame) -> DataFrame:
    """Add topics, topics_found and topic_coverage, based on how many expected_topics appear in the hits' content."""
    topics = coalesce_array(F.array_compact("expected_topics"))
    topics_found = let_bind(
        F.lower(F.array_join("hits.content", " ")),
        lambda text: F.size(
            F.filter(topics, lambda topic: text.contains(F.lower(topic)))
        ),
    )
    with_counts = searches.withColumns(
        {"topics": F.size(topics), "topics_found": topics_found}
    )
    return with_counts.withColumn(
        "topic_coverage", safe_divide(F.col("topics_found"), F.col("topics"))
    )


def evaluate_searches(
    searches: DataFrame,
    ranked: DataFrame,
    keys: Sequence[str],
    passages: DataFrame | None = None,
) -> DataFrame:
    """Add hits and ranking metrics to each search, plus topic coverage if ``passages`` is given."""
    if passages is None:
        return with_ranking_metrics(attach_hits(searches, ranked, keys, ["doc_id"]))
    with_hits = attach_hits(
        searches,
        with_passage_content(materialize(ranked), keys, passages),
        keys,
        ["doc_id", "content"],
    )
    return with_topic_coverage(with_ranking_metrics(with_hits))


def mean_aggregates(metrics: Sequence[str]) -> list[Column]:
    return [F.avg(name).alias(name) for name in metrics]


def summarize_by_group(results: DataFrame) -> DataFrame:
    """Compute mean metrics per strategy (overall, by category and by difficulty) in a single aggregation."""
    return (
        results.withColumn("all", F.lit("all"))
        .unpivot(
            ["strategy", "success", *REPORTED_METRICS],
            ["all", "category", "difficulty"],
            "dimension",
            "group_value",
        )
        .groupBy("strategy", "dimension", "group_value")
        .agg(
            F.count("*").alias("questions"),
            F.avg(F.col("success").cast("int")).alias("success_rate"),
            *mean_aggregates(REPORTED_METRICS),
        )
    )


def side_by_side(
    results: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Return one row per metric with each strategy's mean and, for ``SELECTION_METRICS``, the best strategy.

    Ties go to the strategy listed first. The best strategy is null unless at least two strategies have results.
    """
    means_by_metric = (
        F.array(
            *(
                F.avg(F.when(F.col("strategy") == name, F.col(metric)))
                for name in strategies
            )
        ).alias(metric)
        for metric in REPORTED_METRICS
    )
    strategy_names = F.lit(list(strategies))

    def best_index(metric: str) -> Column:
        rounded = F.transform(metric, tie_key)
        has_winner = F.lit(metric in SELECTION_METRICS) & (
            F.size(F.array_compact(metric)) > 1
        )
        return F.when(
            has_winner, F.array_position(rounded, F.array_max(rounded)).cast("int") - 1
        )

    def build_metric_row(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            *(
                F.col(metric)[i].alias(f"mean_{name}")
                for i, name in enumerate(strategies)
            ),
            F.get(strategy_names, best_index(metric)).alias("best_strategy"),
            F.get(metric, best_index(metric)).alias("best_value"),
        )

    winners = F.array_distinct(
        F.array_compact(F.array(*map(best_index, SELECTION_METRICS)))
    )
    metric_rows = F.inline(F.array(*map(build_metric_row, REPORTED_METRICS)))
    return results.agg(*means_by_metric).select(
        metric_rows, (F.size(winners) == 1).alias("clear_winner")
    )


def compare_settings(
    results: DataFrame, setting_col: str, settings: Sequence[int]
) -> DataFrame:
    """Compute the mean of each selection metric per setting in ``setting_col``, and flag the best setting.

    Means are compared after rounding to four decimals, and ties go to the smaller setting.
    """
    means = (
        results.unpivot(setting_col, list(SELECTION_METRICS), "metric", "value")
        .groupBy(setting_col, "metric")
        .agg(F.count("*").alias("questions"), F.avg("value").alias("mean_value"))
    )
    grid = [
        {setting_col: setting, "metric": metric}
        for setting in settings
        for metric in SELECTION_METRICS
    ]
    rank = F.row_number().over(
        Window.partitionBy("metric").orderBy(
            F.round("mean_value", 4).desc(), setting_col
        )
    )
    return (
        create_local_df(results.sparkSession, grid, f"{setting_col} int, metric string")
        .join(means, [setting_col, "metric"], "left")
        .fillna(0, ["questions"])
        .withColumn("is_best", rank == 1)
    )
