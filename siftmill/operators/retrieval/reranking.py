"""Reranking of retrieved passages by scoring each query-passage pair."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.columns import coalesce_array
from siftmill.functions.text import coalesce_text, tokenize
from siftmill.operators.groups import look_up, top_n_per_group
from siftmill.operators.retrieval.hit_lists import PASSAGE_KEY

RERANK_LIMIT = 10


@dataclass(frozen=True)
class PairScorer:
    """Query-passage scorer: ``prepare`` runs once per text, ``score`` once per prepared pair. Null scores are failures.

    ``prior`` maps a candidate's original rank to an offset that is added to its score.
    """

    prepare: Callable[[Column], Column]
    score: Callable[[Column, Column], Column]
    prior: Callable[[Column], Column] | None = None


def overlap_scorer(stop_words: Sequence[str]) -> PairScorer:
    """Score by the fraction of distinct query tokens found in the passage; null if the query has no tokens."""
    return PairScorer(
        prepare=lambda text: F.array_distinct(tokenize(text, stop_words)),
        score=lambda query, passage: F.try_divide(
            F.array_size(F.array_intersect(coalesce_array(passage), query)),
            F.array_size(query),
        ),
    )


def model_scorer(
    load_model: Callable[[], Callable[[str, list[str]], Sequence[float]]],
) -> PairScorer:
    """Wrap an external model, such as a cross-encoder, as a scorer. The model is loaded once per task.

    Each model call receives one query and a list of passages, so an exception fails only that query.
    """

    def score_batches(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        model = load_model()
        for queries, passages in batches:
            scores = pd.Series(index=queries.index, dtype="float64")
            for query, texts in passages.groupby(queries):
                try:
                    scores[texts.index] = model(query, texts.tolist())
                except Exception:
                    logging.getLogger(__name__).exception(
                        "The pair scorer failed; the query keeps its order."
                    )
            yield scores

    score_udf = F.pandas_udf(score_batches, "double").asNondeterministic()
    return PairScorer(
        prepare=lambda text: text,
        score=lambda query, passage: score_udf(query, coalesce_text(passage)),
    )


def rerank(
    candidates: DataFrame,
    keys: Sequence[str],
    passages: DataFrame,
    scorer: PairScorer,
    limit: int = RERANK_LIMIT,
) -> DataFrame:
    """Rerank each candidate list by pair score and keep the top ``limit``.

    ``candidates`` must contain ``keys``, strategy, chunk_id, rank and ``query`` (the query text as
    prepared by the scorer). Ties are broken by the original rank, which is kept in ``old_rank``. If any
    score in a list fails, the whole list keeps its original order, with null scores and ``reranked``
    false. ``candidates`` is read twice, so materialize it if it is expensive to compute.
    """
    prepared = passages.select(
        *PASSAGE_KEY, scorer.prepare(F.col("content")).alias("passage")
    )
    score = scorer.score(F.col("query"), F.col("passage"))
    scored = (
        look_up(
            candidates.withColumnRenamed("rank", "old_rank"),
            prepared,
            PASSAGE_KEY,
            keys,
            "left",
        )
        .withColumn(
            "score", score + scorer.prior(F.col("old_rank")) if scorer.prior else score
        )
        .drop("query", "passage")
        .withColumn(
            "reranked",
            F.every(F.col("score").isNotNull()).over(Window.partitionBy(*keys)),
        )
        .withColumn("score", F.when(F.col("reranked"), F.col("score")))
    )
    return top_n_per_group(scored, keys, [F.desc("score"), F.col("old_rank")], limit)
